WITH upstream(model_name, ancestors) AS (VALUES
    ('platform_mapping', []),
    ('sales_stage', []),
    ('catalog_stage', []),
    ('dim_genre', ['sales_stage']),
    ('dim_publisher', ['sales_stage']),
    ('dim_platform', ['sales_stage', 'platform_mapping']),
    ('sales_fact', ['sales_stage', 'platform_mapping', 'dim_genre', 'dim_publisher', 'dim_platform']),
    ('catalog_fact', ['catalog_stage']),
    ('enriched_fact', [
        'sales_stage', 'platform_mapping', 'dim_genre', 'dim_publisher', 'dim_platform', 'sales_fact',
        'catalog_stage', 'catalog_fact'
    ])
),
checked AS (
    SELECT table_name AS model_name, count(*)::INT AS checks, count_if(failures > 0)::INT AS failed
    FROM {{contract_report}}
    GROUP BY ALL
),
sized AS (
    SELECT table_name AS model_name, count(*) // count(DISTINCT column_name) AS n
    FROM {{checked_values}}
    GROUP BY ALL
),
models AS (
    SELECT *, NOT EXISTS (FROM checked c WHERE c.failed > 0 AND list_contains(ancestors, c.model_name)) AS built
    FROM upstream JOIN checked USING (model_name) LEFT JOIN sized USING (model_name)
)
SELECT
    model_name,
    CASE WHEN NOT built THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(built, coalesce(n, 0), NULL) AS row_count,
    if(built, checks, NULL) AS checks_run,
    if(built, failed, NULL) AS checks_failed
FROM models

WITH counted AS (
    SELECT
        table_name, column_name, value, count(*) AS n,
        bool_or(table_name LIKE 'dim%') OVER (PARTITION BY column_name, value) AS in_dimension
    FROM {{checked_values}}
    GROUP BY table_name, column_name, value
)
SELECT
    table_name, column_name, check_name,
    coalesce(sum(CASE
        WHEN check_name = 'unique' AND value IS NOT NULL AND n > 1 THEN 1
        WHEN check_name = 'not_null' AND value IS NULL THEN n
        WHEN check_name = 'relationships' AND value IS NOT NULL AND NOT in_dimension THEN n
    END), 0)::BIGINT AS failures
FROM {{declared_checks}}
LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL

WITH members AS (
    SELECT run_id, unnest(json_keys(record)) AS field_name, unnest(json_extract(record, '$.*')) AS value
    FROM {{json_records}}
    WHERE json_type(record) = 'OBJECT'
),
kinds AS (
    SELECT
        run_id, field_name,
        CASE
            WHEN json_type(value) LIKE '%BIGINT' THEN if(try_cast(value ->> '$' AS BIGINT) IS NULL, 'double', 'bigint')
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE nullif(lower(json_type(value)), 'null')
        END AS kind
    FROM members
)
SELECT
    field_name,
    CASE
        WHEN count(kind) = 0 THEN 'null'
        WHEN min(kind) = max(kind) THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'mixed'
    END AS inferred_type,
    count(*) AS present_count,
    count(*) - count(kind) AS null_count,
    min(run_id) AS first_run_id
FROM kinds
GROUP BY field_name

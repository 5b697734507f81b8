SELECT
    snapshot_no, column_name,
    CASE
        WHEN count(text) = 0 THEN 'null'
        WHEN count(text) > count(number) THEN 'string'
        WHEN bool_and(regexp_full_match(text, ' *[+-]?\d+ *')) THEN 'integer'
        ELSE 'double'
    END AS inferred_type,
    count(text) AS value_count,
    count(line_no) - count(text) AS null_count,
    count(text) - count(number) AS text_count,
    snapshot_no = min(snapshot_no) OVER (PARTITION BY column_name) AS is_new
FROM (SELECT DISTINCT snapshot_no, unnest(header) AS column_name FROM {{export_headers}})
LEFT JOIN {{export_cells}} USING (snapshot_no, column_name)
GROUP BY snapshot_no, column_name

WITH bad_numbers AS (
    SELECT DISTINCT file_id, line_no, true AS has_bad_number
    FROM {{export_cells}}
    WHERE text IS NOT NULL AND number IS NULL AND column_name IN (
        'year_of_release', 'na_sales', 'eu_sales', 'jp_sales', 'other_sales', 'global_sales',
        'critic_score', 'critic_count', 'user_count'
    )
)
SELECT
    file_id, line_no, snapshot_no,
    CASE
        WHEN is_complete IS NOT TRUE THEN 'header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'shape'
        WHEN has_bad_number THEN 'number'
    END AS reason,
    line_text
FROM {{split_lines}}
LEFT JOIN {{export_headers}} USING (snapshot_no, file_id)
LEFT JOIN bad_numbers USING (file_id, line_no)
WHERE line_no <> 1 AND line_text <> '' AND reason IS NOT NULL

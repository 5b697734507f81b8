-- One row per field of each data line that fits its header.
SELECT
    snapshot_no, file_id, line_no, column_name,
    if(field IN ('', 'N/A', 'n/a', '#N/A', 'NA', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, field) AS text,
    CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE)
    END AS number
FROM (
    SELECT snapshot_no, file_id, line_no, unnest(header) AS column_name, unnest(fields) AS field
    FROM {{split_lines}} JOIN {{export_headers}} USING (snapshot_no, file_id)
    WHERE line_no <> 1 AND len(fields) = len(header)
)

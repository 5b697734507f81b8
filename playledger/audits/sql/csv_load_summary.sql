WITH accepted AS (SELECT * FROM {{export_headers}} WHERE is_complete),
loaded AS {{archived_sales}},
rejected AS {{csv_rejects}}
SELECT
    snapshot_no,
    count(DISTINCT file_id) AS file_count,
    file_count - (SELECT count(*) FROM accepted a WHERE a.snapshot_no = s.snapshot_no) AS rejected_files,
    (SELECT count(*) FROM loaded l WHERE l.snapshot_no = s.snapshot_no) AS loaded_rows,
    (SELECT count(*) FROM rejected r WHERE r.snapshot_no = s.snapshot_no) AS rejected_lines,
    count(*) FILTER (line_no <> 1 AND coalesce(line_text, '') = '') AS skipped_lines,
    (
        SELECT coalesce(len(list_distinct(flatten(list(header)))), 0)
        FROM accepted a WHERE a.snapshot_no = s.snapshot_no
    )::INT AS column_count
FROM sales_csv s
GROUP BY snapshot_no

WITH merged AS {{feed_merge}}
SELECT model_name, b.status, a.row_count AS rows_before, coalesce(b.row_count, a.row_count) AS rows_after
FROM {{warehouse_build}} a
JOIN (WITH raw_games AS (FROM merged) SELECT * FROM {{warehouse_build}}) b USING (model_name)

-- Every export staged by itself, with the total of its regions.
WITH archived AS MATERIALIZED {{archived_sales}}
SELECT
    s.snapshot_no, staged.*,
    round(
        na_sales::DECIMAL(30, 12) + eu_sales::DECIMAL(30, 12)
        + jp_sales::DECIMAL(30, 12) + other_sales::DECIMAL(30, 12), 2
    ) AS units
FROM (SELECT DISTINCT snapshot_no FROM sales_csv) s, LATERAL (
    WITH raw_sales AS (SELECT * EXCLUDE (snapshot_no) FROM archived a WHERE a.snapshot_no = s.snapshot_no)
    SELECT * FROM {{sales_stage}}
) staged

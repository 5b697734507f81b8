WITH texts AS (SELECT snapshot_no, COLUMNS(* EXCLUDE (snapshot_no))::VARCHAR FROM {{archived_sales}}),
shares AS MATERIALIZED (
    SELECT
        snapshot_no, column_name, [value] AS value,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY snapshot_no, column_name) AS share
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (platform, year_of_release, genre, publisher, rating, global_sales, critic_score)
    )
    GROUP BY snapshot_no, column_name, value
),
steps AS (
    SELECT snapshot_no AS newer, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS older
    FROM sales_csv GROUP BY snapshot_no QUALIFY older IS NOT NULL
)
SELECT
    newer AS snapshot_no, column_name, sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS shifted_pct,
    count(*) - count(b.share) AS new_values, count(*) - count(a.share) AS lost_values
FROM (SELECT * FROM shares JOIN steps ON snapshot_no = older) b
FULL JOIN (SELECT * FROM shares JOIN steps ON snapshot_no = newer) a USING (newer, column_name, value)
GROUP BY newer, column_name

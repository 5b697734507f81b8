WITH staged AS (
    SELECT snapshot_no, game_name, platform, units::DOUBLE AS units, row(
        release_year, genre, publisher, developer, esrb_rating, na_sales, eu_sales, jp_sales, other_sales,
        critic_score, critic_count, user_score, user_count
    ) AS content
    FROM {{staged_snapshots}}
),
steps AS (
    SELECT snapshot_no AS newer, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS older
    FROM (SELECT DISTINCT snapshot_no FROM sales_csv)
    QUALIFY older IS NOT NULL
)
SELECT
    newer AS snapshot_no, game_name, platform,
    CASE WHEN a.older IS NULL THEN 'added' WHEN b.older IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    a.units AS units_before, b.units AS units_after
FROM (FROM staged JOIN steps ON snapshot_no = older) a
FULL JOIN (FROM staged JOIN steps ON snapshot_no = newer) b USING (newer, game_name, platform)
WHERE a.content IS DISTINCT FROM b.content

WITH seen AS (
    SELECT load_no, max(updated_at) AS newest FROM {{staged_winners}} GROUP BY load_no
    UNION ALL
    SELECT NULL, max(updated_at) FROM {{catalog_fact}}
)
SELECT
    l.load_no,
    max(newest) FILTER (s.load_no IS NULL OR s.load_no < l.load_no) AS mark_before,
    max(newest) FILTER (s.load_no IS NULL OR s.load_no <= l.load_no) AS mark_after
FROM (SELECT DISTINCT load_no FROM game_feed) l, seen s
GROUP BY l.load_no

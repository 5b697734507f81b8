WITH RECURSIVE carried AS (
    SELECT DISTINCT id, nullif(lower(trim(name, ' ')), '') AS name
    FROM (SELECT id, name FROM raw_games UNION ALL SELECT id, name FROM game_feed)
    WHERE id IS NOT NULL
),
links AS (SELECT DISTINCT a.id AS one, b.id AS other FROM carried a JOIN carried b USING (name)),
reached(id, member) AS (
    SELECT id, id FROM carried
    UNION
    SELECT id, other FROM reached JOIN links ON member = one
)
SELECT r.id, min(member) AS group_id, count(DISTINCT member) AS group_size, count(DISTINCT name) AS name_count
FROM reached r
JOIN carried c ON c.id = r.member
GROUP BY r.id

WITH marks AS {{load_marks}},
fates AS (
    SELECT
        load_no,
        CASE
            WHEN game_id IS NULL THEN 'unstaged'
            WHEN mark_before IS NULL OR updated_at > mark_before THEN 'applied'
            WHEN updated_at IS NULL THEN 'undated'
            WHEN updated_at = mark_before THEN 'at_mark'
            ELSE 'late'
        END AS fate
    FROM {{load_winners}}
    LEFT JOIN {{staged_winners}} USING (load_no, id)
    JOIN marks USING (load_no)
)
SELECT
    load_no, mark_before, mark_after,
    count(*) FILTER (fate = 'unstaged') AS unstaged_games, count(*) FILTER (fate = 'applied') AS applied_games,
    count(*) FILTER (fate = 'undated') AS undated_games, count(*) FILTER (fate = 'at_mark') AS at_mark_games,
    count(*) FILTER (fate = 'late') AS late_games
FROM marks
LEFT JOIN fates USING (load_no)
GROUP BY ALL

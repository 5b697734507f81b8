WITH stored AS {{catalog_fact}},
merged AS {{catalog_ingest}},
applied AS (
    SELECT * EXCLUDE (mark)
    FROM (WITH raw_games AS (FROM merged) SELECT * FROM {{catalog_fact}}), (SELECT max(updated_at) AS mark FROM stored)
    WHERE mark IS NULL OR updated_at > mark
)
SELECT * FROM applied
UNION ALL
SELECT * FROM stored ANTI JOIN applied USING (game_id)

WITH merged AS {{feed_merge}}
SELECT
    game_id,
    CASE WHEN kept.game_id IS NULL THEN 'missing' WHEN rebuilt.game_id IS NULL THEN 'leftover' ELSE 'different' END
        AS drift,
    kept.updated_at AS incremental_updated_at, rebuilt.updated_at AS rebuilt_updated_at
FROM {{catalog_fact_incremental}} kept
FULL JOIN (WITH raw_games AS (FROM merged) SELECT * FROM {{catalog_fact}}) rebuilt USING (game_id)
WHERE kept IS DISTINCT FROM rebuilt

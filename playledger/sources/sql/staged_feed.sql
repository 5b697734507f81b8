WITH raw_games AS (SELECT * FROM {{flat_feed}} WHERE id IS NOT NULL)
SELECT * FROM {{cleaned_games}}

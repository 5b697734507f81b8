WITH versions AS (
    SELECT *, row(game_name, metacritic_score, user_rating, average_playtime_hours) AS content
    FROM (FROM {{cleaned_games}} UNION ALL BY NAME FROM {{staged_feed}})
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, updated_at ORDER BY record_id DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM versions
    QUALIFY lag(content) OVER (PARTITION BY game_id ORDER BY updated_at) IS DISTINCT FROM content
)
SELECT
    game_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY game_id ORDER BY updated_at) AS valid_to,
    game_name, metacritic_score, user_rating, average_playtime_hours
FROM changes

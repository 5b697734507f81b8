WITH sales AS {{sales_fact}},
games AS (
    SELECT * FROM {{catalog_fact}}
    QUALIFY row_number() OVER (PARTITION BY lower(game_name) ORDER BY ratings_count DESC NULLS LAST, game_id) = 1
)
SELECT * FROM {{name_pairs}}

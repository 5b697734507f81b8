WITH sales AS {{sales_fact}}, games AS {{catalog_fact}}
SELECT * EXCLUDE (catalog_game_id) FROM {{name_pairs}}

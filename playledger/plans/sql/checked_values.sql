-- Every value of every column that has a declared check.
WITH
staged_sales AS {{sales_stage}},
staged_games AS {{catalog_stage}},
cells AS (
    SELECT 'platform_mapping' AS table_name, MAP {
        'platform_code': platform_code, 'platform_name': platform_name, 'manufacturer': manufacturer
    } AS cell FROM platform_mapping
    UNION ALL SELECT 'sales_stage', MAP {'game_platform_id': game_platform_id, 'game_name': game_name} FROM staged_sales
    UNION ALL SELECT 'catalog_stage', MAP {'game_id': game_id, 'game_name': game_name} FROM staged_games
    UNION ALL SELECT 'dim_genre', MAP {'genre_id': genre_id, 'genre_name': genre_name} FROM {{dim_genre}}
    UNION ALL SELECT 'dim_publisher', MAP {
        'publisher_id': publisher_id, 'publisher_name': publisher_name
    } FROM {{dim_publisher}}
    UNION ALL SELECT 'dim_platform', MAP {'platform_code': platform_code} FROM {{dim_platform}}
    UNION ALL SELECT 'sales_fact', MAP {
        'game_platform_id': game_platform_id, 'game_id': game_id, 'game_name': game_name,
        'platform_code': platform_code, 'genre_id': genre_id, 'publisher_id': publisher_id
    } FROM {{sales_fact}}
    UNION ALL SELECT 'catalog_fact', MAP {
        'game_id': game_id, 'game_name': game_name, 'updated_at': updated_at::VARCHAR
    } FROM {{catalog_fact}}
    UNION ALL SELECT 'enriched_fact', MAP {
        'game_platform_id': game_platform_id, 'game_id': game_id, 'game_name': game_name,
        'genre_id': genre_id, 'publisher_id': publisher_id
    } FROM {{enriched_fact}}
)
SELECT table_name, unnest(map_keys(cell)) AS column_name, unnest(map_values(cell)) AS value
FROM cells

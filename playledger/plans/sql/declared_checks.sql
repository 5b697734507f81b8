SELECT table_name, unnest(column_names) AS column_name, check_name
FROM (VALUES
    ('platform_mapping', 'unique', ['platform_code']),
    ('platform_mapping', 'not_null', ['platform_code', 'platform_name', 'manufacturer']),
    ('sales_stage', 'unique', ['game_platform_id']),
    ('sales_stage', 'not_null', ['game_platform_id', 'game_name']),
    ('catalog_stage', 'unique', ['game_id']),
    ('catalog_stage', 'not_null', ['game_id', 'game_name']),
    ('dim_genre', 'unique', ['genre_id', 'genre_name']),
    ('dim_genre', 'not_null', ['genre_id', 'genre_name']),
    ('dim_publisher', 'unique', ['publisher_id', 'publisher_name']),
    ('dim_publisher', 'not_null', ['publisher_id', 'publisher_name']),
    ('dim_platform', 'unique', ['platform_code']),
    ('dim_platform', 'not_null', ['platform_code']),
    ('sales_fact', 'unique', ['game_platform_id']),
    ('sales_fact', 'not_null', ['game_platform_id', 'game_id', 'game_name', 'platform_code']),
    ('sales_fact', 'relationships', ['genre_id', 'publisher_id', 'platform_code']),
    ('catalog_fact', 'unique', ['game_id']),
    ('catalog_fact', 'not_null', ['game_id', 'game_name', 'updated_at']),
    ('enriched_fact', 'unique', ['game_platform_id']),
    ('enriched_fact', 'not_null', ['game_platform_id', 'game_id', 'game_name']),
    ('enriched_fact', 'relationships', ['genre_id', 'publisher_id'])
) checks(table_name, check_name, column_names)

-- The sales fact with dimension names, and its total as a decimal in which null counts 0.
SELECT
    game_platform_id, game_id, platform_code, platform_name, manufacturer, genre_id, publisher_id,
    game_name, developer, release_year, esrb_rating, na_sales, eu_sales, jp_sales, other_sales,
    round(
        na_sales::DECIMAL(30, 12) + eu_sales::DECIMAL(30, 12)
        + jp_sales::DECIMAL(30, 12) + other_sales::DECIMAL(30, 12), 2
    )::DOUBLE AS global_sales,
    critic_score, critic_count, user_score, user_count, genre_name, publisher_name,
    coalesce(global_sales, 0)::DECIMAL(18, 2) AS sold
FROM {{sales_stage}}
LEFT JOIN {{dim_platform}} ON platform = platform_code
LEFT JOIN {{dim_genre}} ON genre = genre_name
LEFT JOIN {{dim_publisher}} ON publisher = publisher_name

-- The enriched fact over two relations, sales and games, that the including statement defines.
SELECT
    s.game_platform_id, s.game_id, s.game_name, s.platform_code, s.platform_name, s.manufacturer,
    s.release_year, s.esrb_rating, s.genre_id, s.publisher_id, s.developer,
    s.na_sales, s.eu_sales, s.jp_sales, s.other_sales, s.global_sales,
    g.metacritic_score, g.user_rating, g.ratings_count, g.average_playtime_hours, g.game_id AS catalog_game_id
FROM sales s
JOIN games g ON lower(s.game_name) = lower(g.game_name)
WHERE s.release_year <= 2016

WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY sold DESC, game_name, platform_code) AS place
    FROM {{labelled_sales}}
),
sales AS (
    SELECT
        lower(game_name) AS match_name,
        arg_min(game_name, place) AS sales_name,
        arg_min(genre_name, place) AS genre_name,
        arg_min(publisher_name, place) AS publisher_name,
        arg_min(nullif(developer, ''), place) AS developer,
        arg_min(nullif(esrb_rating, ''), place) AS esrb_rating,
        min(release_year) AS release_year, count(*) AS sales_rows, sum(sold)::DOUBLE AS units
    FROM ranked
    GROUP BY match_name
),
games AS (
    SELECT *, lower(game_name) AS match_name FROM {{catalog_fact}}
    QUALIFY row_number() OVER (PARTITION BY match_name ORDER BY ratings_count DESC NULLS LAST, game_id) = 1
)
SELECT
    md5(match_name) AS game_key, coalesce(g.game_name, sales_name) AS game_name,
    least(s.release_year, g.release_year) AS release_year, genre_name, publisher_name, developer, s.esrb_rating,
    coalesce(s.sales_rows, 0) AS sales_rows, units, game_id AS catalog_game_id,
    metacritic_score, user_rating, ratings_count, average_playtime_hours
FROM sales s
FULL JOIN games g USING (match_name)

WITH paired AS (
    SELECT *, count(*) OVER (PARTITION BY sales_genre) AS all_games
    FROM (
        SELECT DISTINCT genre_name AS sales_genre, catalog_game_id
        FROM {{enriched_best_match}} JOIN {{dim_genre}} USING (genre_id)
    )
)
SELECT
    sales_genre, genre AS catalog_genre, count(DISTINCT id) AS game_count,
    100 * game_count / any_value(all_games) AS share_pct
FROM paired
JOIN raw_game_genres ON md5(id::VARCHAR) = catalog_game_id
WHERE genre IS NOT NULL
GROUP BY sales_genre, genre

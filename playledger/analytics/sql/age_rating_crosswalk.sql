WITH paired AS (
    SELECT *, count(*) OVER (PARTITION BY sales_rating) AS all_games
    FROM (SELECT DISTINCT esrb_rating AS sales_rating, catalog_game_id FROM {{enriched_best_match}})
)
SELECT
    sales_rating, esrb_rating AS catalog_rating, count(*) AS game_count,
    100 * game_count / any_value(all_games) AS share_pct
FROM paired
JOIN {{catalog_fact}} ON game_id = catalog_game_id
WHERE sales_rating <> '' AND esrb_rating <> ''
GROUP BY sales_rating, esrb_rating

WITH pairs AS (
    SELECT
        e.release_year, unnest(['press', 'player']) AS score_kind,
        unnest([critic_score, user_score]) AS in_sales, unnest([metacritic_score, 2 * user_rating]) AS in_catalog
    FROM {{enriched_best_match}} e
    JOIN {{sales_fact}} USING (game_name, platform_code)
)
SELECT
    release_year, score_kind, count(*) AS pair_count, avg(in_sales) AS mean_sales_score,
    avg(in_catalog) AS mean_catalog_score, avg(abs(in_sales - in_catalog)) AS mean_gap
FROM pairs
WHERE in_sales IS NOT NULL AND in_catalog IS NOT NULL
GROUP BY release_year, score_kind

WITH paired AS (
    SELECT *, count(*) OVER (PARTITION BY platform_code) AS all_games
    FROM (SELECT DISTINCT platform_code, catalog_game_id FROM {{enriched_best_match}})
)
SELECT
    platform_code, platform AS catalog_platform, count(DISTINCT id) AS game_count,
    100 * game_count / any_value(all_games) AS share_pct
FROM paired
JOIN raw_game_platforms ON md5(id::VARCHAR) = catalog_game_id
WHERE platform IS NOT NULL
GROUP BY platform_code, platform

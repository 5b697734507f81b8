SELECT
    platform_code, count(*) AS game_count, sum(sold)::DOUBLE AS units,
    count(*) FILTER (is_exclusive) AS exclusive_games, sum(if(is_exclusive, sold, 0))::DOUBLE AS exclusive_units,
    100 * exclusive_units / nullif(units, 0) AS exclusive_pct
FROM (SELECT *, count(*) OVER (PARTITION BY game_name) = 1 AS is_exclusive FROM {{labelled_sales}})
GROUP BY platform_code

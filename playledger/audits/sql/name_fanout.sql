SELECT
    match_name, catalog_games, count(*) AS sales_rows, sales_rows * (catalog_games - 1) AS surplus_rows,
    sum(sold)::DOUBLE * (catalog_games - 1) AS surplus_units
FROM {{partnered_sales}}
WHERE catalog_games > 1 AND release_year <= 2016
GROUP BY match_name, catalog_games

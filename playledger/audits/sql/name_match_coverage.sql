SELECT
    release_year, count(*) AS sales_rows, count(*) FILTER (catalog_games > 0) AS matched_rows,
    count(*) FILTER (catalog_games > 1) AS ambiguous_rows, sum(sold)::DOUBLE AS units,
    sum(if(catalog_games > 0, sold, 0))::DOUBLE AS matched_units, 100 * matched_units / nullif(units, 0) AS matched_pct
FROM {{partnered_sales}}
GROUP BY release_year

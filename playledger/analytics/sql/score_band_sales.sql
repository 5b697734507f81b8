SELECT
    if(metacritic_score = 100, 90, metacritic_score // 10 * 10)::INT AS score_band,
    count(*) AS sales_rows, count(*) FILTER (global_sales >= 1) AS million_sellers,
    avg(global_sales) AS mean_units, median(global_sales) AS median_units
FROM {{enriched_best_match}}
WHERE global_sales IS NOT NULL
GROUP BY score_band

SELECT
    platform_code, release_year,
    release_year::BIGINT - min(release_year) OVER (PARTITION BY platform_code) AS age_years,
    count(*) AS sales_rows, sum(sold)::DOUBLE AS units,
    (sum(sum(sold)) OVER (PARTITION BY platform_code ORDER BY release_year))::DOUBLE AS cumulative_units,
    row_number() OVER (PARTITION BY platform_code ORDER BY sum(sold) DESC, release_year) = 1 AS is_peak
FROM {{labelled_sales}}
WHERE release_year IS NOT NULL
GROUP BY platform_code, release_year

SELECT
    release_year, platform_code, manufacturer, sum(sold)::DOUBLE AS units,
    100 * units / nullif(sum(sum(sold)) OVER (PARTITION BY release_year), 0) AS share_pct,
    (rank() OVER (PARTITION BY release_year ORDER BY sum(sold) DESC))::INT AS place
FROM {{labelled_sales}}
GROUP BY release_year, platform_code, manufacturer

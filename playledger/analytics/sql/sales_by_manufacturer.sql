SELECT manufacturer, count(DISTINCT platform_code) AS platform_count, count(*) AS sales_rows, sum(sold)::DOUBLE AS units
FROM {{labelled_sales}}
GROUP BY manufacturer

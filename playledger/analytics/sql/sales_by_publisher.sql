SELECT
    publisher_name, count(DISTINCT game_name) AS game_count, count(*) AS sales_rows, sum(sold)::DOUBLE AS units,
    rank() OVER (ORDER BY sum(sold) DESC) AS place
FROM {{labelled_sales}}
GROUP BY publisher_name

SELECT
    grouping(release_year, genre_name, manufacturer)::INT AS rolled_up, release_year, genre_name, manufacturer,
    count(*) AS sales_rows, count(DISTINCT game_name) AS game_count,
    coalesce(fsum(na_sales), 0) AS na_sales, coalesce(fsum(eu_sales), 0) AS eu_sales,
    coalesce(fsum(jp_sales), 0) AS jp_sales, coalesce(fsum(other_sales), 0) AS other_sales,
    sum(sold)::DOUBLE AS global_sales
FROM {{labelled_sales}}
GROUP BY CUBE (release_year, genre_name, manufacturer)
HAVING count(*) > 0

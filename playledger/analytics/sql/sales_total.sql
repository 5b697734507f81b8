SELECT
    coalesce(sum(sold), 0)::DOUBLE AS units,
    count(*) AS sales_rows,
    count(*) - count(global_sales) AS rows_without_total,
    count(DISTINCT game_name) AS game_count
FROM {{labelled_sales}}

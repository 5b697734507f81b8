SELECT
    if(genre_name IN ('Puzzle', 'Adventure', 'Strategy'), 'niche', 'other') AS genre_group,
    count(*) AS sales_rows, sum(sold)::DOUBLE AS units,
    100 * units / nullif(sum(sum(sold)) OVER (), 0) AS share_pct
FROM {{labelled_sales}}
GROUP BY genre_group

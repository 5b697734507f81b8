SELECT
    game_name, row_number() OVER best_first AS place, sum(sold)::DOUBLE AS units,
    (sum(sum(sold)) OVER best_first)::DOUBLE AS cumulative_units,
    100 * cumulative_units / nullif(sum(sum(sold)) OVER (), 0) AS cumulative_pct
FROM {{labelled_sales}}
GROUP BY game_name
WINDOW best_first AS (ORDER BY sum(sold) DESC, game_name)

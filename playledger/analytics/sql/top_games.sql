SELECT
    game_name,
    (row_number() OVER (ORDER BY sum(sold) DESC, game_name))::INT AS place,
    sum(sold)::DOUBLE AS units,
    count(*) AS platform_count
FROM {{labelled_sales}}
GROUP BY game_name
QUALIFY place <= 10

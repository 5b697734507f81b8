SELECT
    release_year, genre_name, game_name,
    (row_number() OVER (PARTITION BY release_year, genre_name ORDER BY sum(sold) DESC, game_name))::INT AS place,
    sum(sold)::DOUBLE AS units
FROM {{labelled_sales}}
GROUP BY release_year, genre_name, game_name
QUALIFY place <= 10

-- The sales rows, each with the number of catalogue games that share its name.
SELECT s.*, lower(game_name) AS match_name, coalesce(partners, 0) AS catalog_games
FROM {{labelled_sales}} s
LEFT JOIN (SELECT lower(game_name) AS name, count(*) AS partners FROM {{catalog_fact}} GROUP BY ALL)
    ON name = lower(game_name)

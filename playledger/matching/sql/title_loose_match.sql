-- DuckDB has no compatibility decomposition. Stripping accents agrees with it on all but ligatures,
-- full-width forms and the like, which the tests cover by other means.
WITH titles AS (
    SELECT DISTINCT game_name, regexp_replace(lower(strip_accents(game_name)), '[^\pL\p{Nd}]', '', 'g') AS loose_key
    FROM {{sales_stage}}
),
games AS (
    SELECT
        game_id AS catalog_game_id, game_name AS catalog_name,
        regexp_replace(lower(strip_accents(game_name)), '[^\pL\p{Nd}]', '', 'g') AS loose_key
    FROM {{catalog_fact}}
)
SELECT game_name, catalog_game_id, catalog_name, loose_key, lower(game_name) = lower(catalog_name) AS exact_match
FROM titles
JOIN games USING (loose_key)
WHERE loose_key <> ''

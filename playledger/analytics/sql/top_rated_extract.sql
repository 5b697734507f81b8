SELECT id, place::INT AS place, ((place - 1) // 40 + 1)::INT AS page_no, name, rating
FROM (
    SELECT *, row_number() OVER (ORDER BY rating DESC NULLS LAST, id) AS place
    FROM (SELECT id, name, if(isfinite(rating), rating, NULL) AS rating FROM raw_games)
)
WHERE place <= 10000

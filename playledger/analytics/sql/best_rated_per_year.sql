WITH weighted AS (
    SELECT
        release_year, game_id, game_name, user_rating, ratings_count,
        (user_rating * ratings_count + 50 * avg(user_rating) OVER ()) / (ratings_count + 50) AS weighted_rating
    FROM {{catalog_fact}}
    WHERE user_rating IS NOT NULL AND ratings_count > 0
)
SELECT *, (row_number() OVER (PARTITION BY release_year ORDER BY weighted_rating DESC, game_id))::INT AS place
FROM weighted
QUALIFY place <= 10

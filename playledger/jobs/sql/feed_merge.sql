WITH winners AS {{feed_winners}}
SELECT
    id, name, slug, released, rating, rating_top, ratings_count, metacritic, playtime, updated, esrb_rating, load_no
FROM winners
UNION ALL
SELECT *, NULL FROM raw_games ANTI JOIN winners USING (id)

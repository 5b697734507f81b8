-- The raw games with their lists, after merging a relation winners that the including statement defines.
SELECT
    id, name, slug, released, rating, rating_top, ratings_count, metacritic, playtime, updated, esrb_rating,
    genres, platforms
FROM winners
UNION ALL
SELECT
    g.*,
    coalesce((SELECT list(genre ORDER BY list_pos) FROM raw_game_genres c WHERE c.id = g.id), []),
    coalesce((SELECT list(platform ORDER BY list_pos) FROM raw_game_platforms c WHERE c.id = g.id), [])
FROM raw_games g
ANTI JOIN winners USING (id)

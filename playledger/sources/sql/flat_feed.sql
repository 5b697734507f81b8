SELECT
    * EXCLUDE (esrb_rating, genres, parent_platforms),
    f.esrb_rating.name AS esrb_rating,
    coalesce([g.name FOR g IN f.genres], []) AS genres,
    coalesce([p.platform.name FOR p IN f.parent_platforms], []) AS platforms
FROM game_feed f

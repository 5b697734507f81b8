-- The games that staging keeps: the columns of the ratings fact, beside all raw ones.
SELECT
    * REPLACE (trim(esrb_rating, ' ') AS esrb_rating),
    md5(id::VARCHAR) AS game_id,
    trim(name, ' ') AS game_name,
    slug AS game_slug,
    year(release_date)::INT AS release_year,
    if(metacritic BETWEEN 0 AND 100, metacritic, NULL) AS metacritic_score,
    if(isfinite(rating), rating, NULL) AS user_rating,
    rating_top AS max_user_rating,
    if(playtime <= 8760, playtime, NULL) AS average_playtime_hours
FROM {{parsed_games}}
WHERE playtime > 0 AND trim(name, ' ') <> ''
    AND (released IS NULL OR release_date IS NOT NULL)
    AND (updated IS NULL OR updated_at IS NOT NULL)

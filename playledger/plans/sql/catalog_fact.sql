SELECT
    game_id, game_name, game_slug, esrb_rating, release_date, release_year, metacritic_score, user_rating,
    max_user_rating, ratings_count, average_playtime_hours, updated_at
FROM {{cleaned_games}}

SELECT
    game_id, game_name, game_slug, esrb_rating, metacritic_score, user_rating, max_user_rating,
    ratings_count, average_playtime_hours, release_date, updated_at
FROM {{cleaned_games}}

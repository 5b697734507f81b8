SELECT slug AS game_slug, rating AS user_rating, rating_top AS max_user_rating FROM raw_games

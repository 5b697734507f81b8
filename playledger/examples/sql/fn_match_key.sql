SELECT id, lower(trim(name, ' ')) AS match_key FROM raw_games

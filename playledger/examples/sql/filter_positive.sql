SELECT * FROM raw_games WHERE playtime > 0

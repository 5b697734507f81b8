SELECT id, if(playtime <= 8760, playtime, NULL) AS average_playtime_hours FROM raw_games

SELECT id, if(metacritic BETWEEN 0 AND 100, metacritic, NULL) AS metacritic_score FROM raw_games

SELECT DISTINCT id, record_id, name FROM game_feed QUALIFY record_id = max(record_id) OVER (PARTITION BY id)

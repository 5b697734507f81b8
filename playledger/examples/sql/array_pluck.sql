SELECT record_id, genres FROM {{flat_feed}}

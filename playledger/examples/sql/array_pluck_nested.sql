SELECT record_id, platforms FROM {{flat_feed}}

SELECT record_id, esrb_rating FROM {{flat_feed}}

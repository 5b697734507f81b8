SELECT record_id, (generate_subscripts(genres, 1) - 1)::INT AS list_pos, unnest(genres) AS genre FROM {{flat_feed}}

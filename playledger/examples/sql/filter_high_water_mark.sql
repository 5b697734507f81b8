SELECT id, updated_at FROM {{parsed_feed}}, {{agg_high_water_mark}} WHERE mark IS NULL OR updated_at > mark

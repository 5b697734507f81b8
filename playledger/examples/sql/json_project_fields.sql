WITH records AS {{all_results}}
SELECT * EXCLUDE (esrb_rating, genres, platforms, reviews_count, tba) FROM {{record_fields}}

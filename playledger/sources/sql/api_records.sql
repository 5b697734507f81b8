SELECT * EXCLUDE (reviews_count, tba)
FROM {{decoded_records}}

SELECT * EXCLUDE (release_date, updated_at)
FROM {{parsed_feed}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, load_no ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1

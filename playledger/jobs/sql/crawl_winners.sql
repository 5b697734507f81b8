WITH raw_games AS {{decoded_records}}
SELECT * EXCLUDE (run_id, page_no, record_pos, release_date, updated_at)
FROM {{parsed_games}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY run_id DESC, updated_at DESC NULLS LAST, page_no DESC, record_pos DESC
) = 1

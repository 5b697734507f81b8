WITH records AS (
    SELECT
        run_id, id, page_no,
        count(DISTINCT page_no) OVER (PARTITION BY run_id, id) > 1 AS is_repeated,
        run_id = min(run_id) OVER (PARTITION BY id) AND id NOT IN (SELECT id FROM raw_games) AS is_new
    FROM {{api_records}}
)
SELECT
    run_id, count(page_no) AS record_count, count(page_no) - count(id) AS null_ids, count(DISTINCT id) AS game_count,
    count(DISTINCT id) FILTER (is_repeated) AS repeated_games, count(DISTINCT id) FILTER (is_new) AS new_games
FROM {{api_run_cutoff}}
LEFT JOIN records USING (run_id)
WHERE succeeded
GROUP BY run_id

WITH edits AS (
    SELECT min(load_no) AS load_no, date_diff('microsecond', updated_at, min(landed_at)) / 3600e6 AS hours
    FROM {{parsed_feed}}
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY id, updated_at
)
SELECT
    load_no, list_min([n FOR n IN [1, 24, 168, 720, 8760] IF hours <= n]) AS within_hours, count(*) AS edit_count,
    100 * sum(count(*)) OVER (PARTITION BY load_no ORDER BY within_hours NULLS LAST)
        / sum(count(*)) OVER (PARTITION BY load_no) AS cumulative_pct
FROM edits
GROUP BY load_no, within_hours

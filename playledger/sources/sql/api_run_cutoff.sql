WITH requested AS {{requested_pages}},
stops AS (
    SELECT
        run_id, page_no AS stop_page, outcome, outcome IN ('empty', 'last', 'cap') AS succeeded,
        CASE WHEN outcome IN ('last', 'cap') THEN page_no WHEN outcome = 'empty' THEN page_no - 1 ELSE 0 END
            AS accepted_pages
    FROM requested
    WHERE outcome IS NOT NULL
    QUALIFY page_no = min(page_no) OVER (PARTITION BY run_id)
)
SELECT s.*, coalesce(sum(json_array_length(page, '$.results')), 0)::BIGINT AS record_count
FROM stops s
LEFT JOIN requested r ON r.run_id = s.run_id AND r.page_no <= s.accepted_pages
GROUP BY ALL

SELECT run_id, page_no, (generate_subscripts(results, 1) - 1)::INT AS record_pos, unnest(results) AS record
FROM (
    SELECT run_id, page_no, json_extract(page, '$.results[*]') AS results
    FROM {{requested_pages}}
    JOIN {{api_run_cutoff}} USING (run_id)
    WHERE page_no <= accepted_pages
)

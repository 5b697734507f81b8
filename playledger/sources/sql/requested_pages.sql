-- Pages 1 to 250 of every crawl with their last answers, and the outcome if the crawl stops there.
WITH answers AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS page
    FROM api_pages
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_id, page_no)
)
SELECT
    *,
    CASE
        WHEN fetch_id IS NULL THEN 'missing'
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'undecodable'
        WHEN json_type(page, '$.results') NOT IN ('ARRAY', 'NULL') THEN 'undecodable'
        WHEN coalesce(json_array_length(page, '$.results'), 0) = 0 THEN 'empty'
        WHEN coalesce(page ->> '$.next', '') = '' THEN 'last'
        WHEN page_no = 250 THEN 'cap'
    END AS outcome
FROM (SELECT run_id, unnest(range(1, 251))::INT AS page_no FROM (SELECT DISTINCT run_id FROM api_pages))
LEFT JOIN answers USING (run_id, page_no)

WITH attempts AS (
    SELECT
        http_status, coalesce(http_status >= 400, true) AS has_failed,
        (min(fetched_at) OVER page)::DATE AS day,
        fetch_id = max(fetch_id) OVER page AS is_last,
        bool_or(has_failed) OVER page AS ever_failed
    FROM api_pages
    WINDOW page AS (PARTITION BY run_id, page_no)
)
SELECT
    day, count(*) FILTER (is_last) AS pages, count(*) AS requests,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status BETWEEN 400 AND 499 AND http_status <> 429) AS refused,
    count(*) FILTER (http_status >= 500) AS server_errors,
    count(*) FILTER (is_last AND ever_failed AND NOT has_failed) AS recovered_pages,
    count(*) FILTER (is_last AND has_failed) AS lost_pages
FROM attempts
GROUP BY day

SELECT run_id, page_no, fetch_id, http_status, strlen(body) AS body_bytes, md5(body) AS body_md5
FROM {{requested_pages}}
JOIN {{api_run_cutoff}} USING (run_id)
WHERE page_no <= stop_page

SELECT fetch_id, (generate_subscripts(results, 1) - 1)::INT AS record_pos, unnest(results) AS record
FROM (SELECT fetch_id, json_extract(if(json_valid(body), body, NULL), '$.results[*]') AS results FROM api_pages)

SELECT DISTINCT md5(genre) AS genre_id, genre AS genre_name
FROM {{sales_stage}}
WHERE genre <> ''

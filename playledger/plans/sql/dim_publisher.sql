SELECT DISTINCT md5(publisher) AS publisher_id, publisher AS publisher_name
FROM {{sales_stage}}
WHERE publisher <> ''

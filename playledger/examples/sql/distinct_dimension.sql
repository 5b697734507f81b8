SELECT DISTINCT md5(developer) AS developer_id, developer AS developer_name FROM {{sales_stage}} WHERE developer <> ''

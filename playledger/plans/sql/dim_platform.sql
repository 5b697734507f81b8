SELECT platform_code, platform_name, manufacturer
FROM (SELECT DISTINCT platform AS platform_code FROM {{sales_stage}})
LEFT JOIN platform_mapping USING (platform_code)

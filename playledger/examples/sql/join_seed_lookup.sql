SELECT platform AS platform_code, name, platform_name, manufacturer
FROM raw_sales
LEFT JOIN platform_mapping m ON platform = m.platform_code

SELECT name, platform, md5(coalesce(name, null_text) || '-' || coalesce(platform, null_text)) AS game_platform_id
FROM (SELECT *, '_dbt_utils_surrogate_key_null_' AS null_text FROM raw_sales)

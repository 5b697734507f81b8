SELECT outcome, count(*) AS row_count, coalesce(fsum(global_sales), 0) AS source_units
FROM (
    SELECT if(preference = 1, 'kept', 'duplicate') AS outcome, global_sales FROM {{ranked_sales}}
    UNION ALL
    SELECT if(trim(name, ' ') <> '', 'blank_platform', 'blank_name'), global_sales
    FROM {{finite_sales}}
    WHERE (trim(name, ' ') <> '' AND trim(platform, ' ') <> '') IS NOT TRUE
)
GROUP BY outcome

SELECT
    trim(name, ' ') AS game_name, trim(platform, ' ') AS platform, count(*) AS row_count,
    count(DISTINCT year_of_release) AS year_count, max(global_sales) AS kept_units,
    coalesce(fsum(global_sales) FILTER (preference > 1), 0) AS discarded_units,
    max(global_sales) IS NOT DISTINCT FROM max(global_sales) FILTER (preference > 1) AS tied
FROM {{ranked_sales}}
GROUP BY 1, 2
HAVING count(*) > 1

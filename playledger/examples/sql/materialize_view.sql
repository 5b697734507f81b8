SELECT release_year, count(*) AS sales_rows FROM {{sales_stage}} GROUP BY release_year

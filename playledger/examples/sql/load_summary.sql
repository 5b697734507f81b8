SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE raw_sales))::INT AS column_count FROM raw_sales

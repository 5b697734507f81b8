SELECT name, trim(name, ' ') AS trimmed FROM raw_sales

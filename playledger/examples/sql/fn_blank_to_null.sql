SELECT publisher, nullif(trim(publisher, ' '), '') AS cleaned FROM raw_sales

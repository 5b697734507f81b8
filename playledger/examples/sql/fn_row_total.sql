SELECT name, platform, na_sales + eu_sales + jp_sales + other_sales AS total FROM raw_sales

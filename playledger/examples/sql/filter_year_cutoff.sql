SELECT * FROM raw_sales WHERE year_of_release <= 2016

SELECT * FROM raw_sales WHERE trim(name, ' ') <> '' AND trim(platform, ' ') <> ''

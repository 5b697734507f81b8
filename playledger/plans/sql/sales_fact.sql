SELECT * EXCLUDE (genre_name, publisher_name, sold)
FROM {{labelled_sales}}

SELECT game_name, platform_code, manufacturer, genre_name, publisher_name, global_sales FROM {{labelled_sales}}

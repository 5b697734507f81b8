SELECT id, year(release_date)::INT AS release_year FROM {{parsed_games}}

SELECT id, release_date FROM {{parsed_games}}

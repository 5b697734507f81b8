SELECT max(updated_at) AS mark FROM {{parsed_games}}

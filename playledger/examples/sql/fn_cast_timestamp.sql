SELECT id, updated_at FROM {{parsed_games}}

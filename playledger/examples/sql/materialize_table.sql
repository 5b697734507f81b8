SELECT id, game_name, release_date, updated_at FROM {{cleaned_games}}

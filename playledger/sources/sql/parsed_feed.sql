WITH raw_games AS {{flat_feed}}
SELECT * FROM {{parsed_games}}

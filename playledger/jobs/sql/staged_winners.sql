WITH winners AS {{load_winners}}
SELECT * FROM (WITH raw_games AS (FROM winners) SELECT * FROM {{cleaned_games}})

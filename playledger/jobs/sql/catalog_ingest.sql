WITH winners AS {{crawl_winners}}
SELECT * FROM {{merged_games}}

WITH winners AS {{feed_winners}}
SELECT id, 'genres' AS list_name, list_pos, genre AS list_value FROM raw_game_genres ANTI JOIN winners USING (id)
UNION ALL
SELECT id, 'platforms', list_pos, platform FROM raw_game_platforms ANTI JOIN winners USING (id)
UNION ALL
SELECT id, 'genres', (generate_subscripts(genres, 1) - 1)::INT, unnest(genres) FROM winners
UNION ALL
SELECT id, 'platforms', (generate_subscripts(platforms, 1) - 1)::INT, unnest(platforms) FROM winners

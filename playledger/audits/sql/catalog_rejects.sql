WITH games AS {{parsed_games}}
SELECT id, 'blank_name' AS issue, name AS raw_value, true AS drops_row FROM games WHERE coalesce(trim(name, ' '), '') = ''
UNION ALL SELECT id, 'no_playtime', playtime::VARCHAR, true FROM games WHERE coalesce(playtime, 0) <= 0
UNION ALL SELECT id, 'bad_released', released, true FROM games WHERE released IS NOT NULL AND release_date IS NULL
UNION ALL SELECT id, 'bad_updated', updated, true FROM games WHERE updated IS NOT NULL AND updated_at IS NULL
UNION ALL SELECT id, 'score_out_of_range', metacritic::VARCHAR, false FROM games WHERE metacritic NOT BETWEEN 0 AND 100
UNION ALL SELECT id, 'playtime_over_cap', playtime::VARCHAR, false FROM games WHERE playtime > 8760

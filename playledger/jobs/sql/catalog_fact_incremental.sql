SELECT
    game_id, game_name, game_slug, esrb_rating, release_date, release_year, metacritic_score, user_rating,
    max_user_rating, ratings_count, average_playtime_hours, updated_at
FROM (
    SELECT * FROM {{catalog_fact}}
    UNION ALL BY NAME
    SELECT * FROM {{staged_winners}} JOIN {{load_marks}} USING (load_no)
    WHERE mark_before IS NULL OR updated_at > mark_before
)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY load_no DESC NULLS LAST) = 1

SELECT
    genre, platform, count(*) AS game_count, avg(metacritic_score) AS mean_press_score,
    avg(average_playtime_hours) AS mean_playtime_hours,
    sum(user_rating * ratings_count) FILTER (ratings_count > 0)
        / sum(ratings_count) FILTER (ratings_count > 0 AND user_rating IS NOT NULL) AS weighted_rating
FROM {{cleaned_games}}
JOIN (SELECT DISTINCT id, genre FROM raw_game_genres WHERE genre IS NOT NULL) USING (id)
JOIN (SELECT DISTINCT id, platform FROM raw_game_platforms WHERE platform IS NOT NULL) USING (id)
GROUP BY genre, platform

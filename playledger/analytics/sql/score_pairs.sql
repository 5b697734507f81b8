-- Every row of either fact with a score and a total, and one empty row per score to keep it listed.
SELECT score_name, score, global_sales
FROM (SELECT global_sales, critic_score::DOUBLE AS critic_score, user_score FROM {{sales_fact}})
    UNPIVOT (score FOR score_name IN (critic_score, user_score))
WHERE global_sales IS NOT NULL
UNION ALL
SELECT score_name, score, global_sales
FROM (SELECT global_sales, COLUMNS('metacritic|user_rating|ratings_count|playtime')::DOUBLE FROM {{enriched_fact}})
    UNPIVOT (score FOR score_name IN (metacritic_score, user_rating, ratings_count, average_playtime_hours))
WHERE global_sales IS NOT NULL
UNION ALL
SELECT
    unnest(['critic_score', 'user_score', 'metacritic_score', 'user_rating', 'ratings_count', 'average_playtime_hours']),
    NULL, NULL

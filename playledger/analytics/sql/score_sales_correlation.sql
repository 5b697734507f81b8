SELECT
    score_name, count(score) AS pair_count,
    if(min(score) < max(score) AND min(global_sales) < max(global_sales), corr(score, global_sales), NULL)
        AS correlation
FROM {{score_pairs}}
GROUP BY score_name

WITH ranked AS (
    SELECT
        score_name, score,
        rank() OVER (PARTITION BY score_name ORDER BY score)
            + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS x,
        rank() OVER (PARTITION BY score_name ORDER BY global_sales)
            + (count(*) OVER (PARTITION BY score_name, global_sales) - 1) / 2 AS y
    FROM {{score_pairs}}
)
SELECT
    score_name, count(score) AS pair_count,
    nullif(corr(x, y) FILTER (score IS NOT NULL), 'NaN'::DOUBLE) AS correlation
FROM ranked
GROUP BY score_name

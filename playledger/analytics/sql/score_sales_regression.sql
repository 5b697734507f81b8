WITH moments AS (
    SELECT
        genre_name, count(*) AS sales_rows, avg(y) AS mean_y, avg(a) AS mean_a, avg(b) AS mean_b,
        stddev_pop(y) AS sd_y, stddev_pop(a) AS sd_a, stddev_pop(b) AS sd_b,
        corr(a, y) AS r_ay, corr(b, y) AS r_by, corr(a, b) AS r_ab,
        min(a) < max(a) AND min(b) < max(b) AND min(y) < max(y) AND 1 - r_ab * r_ab > 1e-12 AS is_unique
    FROM (
        SELECT genre_name, ln(global_sales) AS y, metacritic_score AS a, user_rating AS b
        FROM {{enriched_best_match}} JOIN {{dim_genre}} USING (genre_id)
        WHERE global_sales > 0 AND metacritic_score IS NOT NULL AND user_rating IS NOT NULL
    )
    GROUP BY genre_name
    HAVING count(*) >= 30
),
standardised AS (
    SELECT
        *,
        if(is_unique, (r_ay - r_by * r_ab) / (1 - r_ab * r_ab), NULL) AS beta_a,
        if(is_unique, (r_by - r_ay * r_ab) / (1 - r_ab * r_ab), NULL) AS beta_b
    FROM moments
)
SELECT
    genre_name, sales_rows,
    mean_y - beta_a * sd_y / sd_a * mean_a - beta_b * sd_y / sd_b * mean_b AS intercept,
    beta_a * sd_y / sd_a AS press_slope, beta_b * sd_y / sd_b AS player_slope,
    beta_a * r_ay + beta_b * r_by AS r_squared
FROM standardised

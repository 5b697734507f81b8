-- The raw sales with NaN and infinite numbers made null.
SELECT * REPLACE (
    if(isfinite(year_of_release), year_of_release, NULL) AS year_of_release,
    if(isfinite(na_sales), na_sales, NULL) AS na_sales,
    if(isfinite(eu_sales), eu_sales, NULL) AS eu_sales,
    if(isfinite(jp_sales), jp_sales, NULL) AS jp_sales,
    if(isfinite(other_sales), other_sales, NULL) AS other_sales,
    if(isfinite(global_sales), global_sales, NULL) AS global_sales,
    if(isfinite(critic_score), critic_score, NULL) AS critic_score,
    if(isfinite(critic_count), critic_count, NULL) AS critic_count,
    if(isfinite(user_count), user_count, NULL) AS user_count
)
FROM raw_sales

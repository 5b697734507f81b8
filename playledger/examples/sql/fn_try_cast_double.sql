SELECT
    user_score,
    if(regexp_full_match(user_score, ' *[+-]?(\d+\.?\d*|\.\d+) *'), try_cast(user_score AS DOUBLE), NULL) AS number
FROM raw_sales

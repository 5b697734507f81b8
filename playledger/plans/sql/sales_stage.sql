SELECT
    md5(name || '-' || platform) AS game_platform_id,
    md5(name) AS game_id,
    trim(name, ' ') AS game_name,
    trim(platform, ' ') AS platform,
    try_cast(round(year_of_release) AS INT) AS release_year,
    trim(genre, ' ') AS genre,
    trim(publisher, ' ') AS publisher,
    trim(developer, ' ') AS developer,
    trim(rating, ' ') AS esrb_rating,
    na_sales, eu_sales, jp_sales, other_sales,
    try_cast(round(critic_score) AS INT) AS critic_score,
    try_cast(round(critic_count) AS INT) AS critic_count,
    if(regexp_full_match(user_score, ' *[+-]?(\d+\.?\d*|\.\d+) *'), try_cast(user_score AS DOUBLE), NULL) AS user_score,
    try_cast(round(user_count) AS INT) AS user_count
FROM {{ranked_sales}}
WHERE preference = 1

SELECT critic_score, try_cast(round(critic_score) AS INT) AS rounded FROM raw_sales

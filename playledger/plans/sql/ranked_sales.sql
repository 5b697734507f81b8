-- The named raw rows, numbered within each game and platform, with the decimal sum of their regions.
SELECT
    *,
    round(
        na_sales::DECIMAL(30, 12) + eu_sales::DECIMAL(30, 12)
        + jp_sales::DECIMAL(30, 12) + other_sales::DECIMAL(30, 12), 2
    ) AS regions_total,
    row_number() OVER (
        PARTITION BY trim(name, ' '), trim(platform, ' ')
        ORDER BY global_sales DESC NULLS LAST, name, platform, year_of_release, genre, publisher, developer,
            rating, na_sales, eu_sales, jp_sales, other_sales, critic_score, critic_count, user_score, user_count
    ) AS preference
FROM {{finite_sales}}
WHERE trim(name, ' ') <> '' AND trim(platform, ' ') <> ''

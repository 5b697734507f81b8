SELECT
    name, platform,
    round(
        na_sales::DECIMAL(30, 12) + eu_sales::DECIMAL(30, 12)
        + jp_sales::DECIMAL(30, 12) + other_sales::DECIMAL(30, 12), 2
    )::DOUBLE AS total
FROM {{finite_sales}}

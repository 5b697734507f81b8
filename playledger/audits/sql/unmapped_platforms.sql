WITH codes AS (
    SELECT
        platform_code,
        ltrim(regexp_replace(lower(strip_accents(platform_code)), '[^\pL\p{Nd}]', '', 'g'), '0') AS plain_code
    FROM (SELECT platform_code FROM platform_mapping UNION SELECT platform FROM {{sales_stage}})
),
suggestions AS (
    SELECT plain_code, platform_code AS suggested_code
    FROM codes SEMI JOIN platform_mapping USING (platform_code)
    QUALIFY count(*) OVER (PARTITION BY plain_code) = 1
)
SELECT platform_code, count(*) AS sales_rows, sum(sold)::DOUBLE AS units, suggested_code
FROM {{labelled_sales}}
JOIN codes USING (platform_code)
LEFT JOIN suggestions USING (plain_code)
WHERE manufacturer IS NULL
GROUP BY platform_code, suggested_code

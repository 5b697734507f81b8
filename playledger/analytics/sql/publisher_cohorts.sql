WITH releases AS (
    SELECT publisher_name, release_year, sold, min(release_year) OVER (PARTITION BY publisher_name) AS debut_year
    FROM {{labelled_sales}}
    WHERE publisher_name IS NOT NULL AND release_year IS NOT NULL
),
cohorts AS (SELECT debut_year, count(DISTINCT publisher_name) AS newcomers FROM releases GROUP BY debut_year)
SELECT
    debut_year, release_year, count(DISTINCT publisher_name) AS active_publishers, sum(sold)::DOUBLE AS units,
    100 * active_publishers / newcomers AS active_pct
FROM releases
JOIN cohorts USING (debut_year)
GROUP BY debut_year, release_year, newcomers

SELECT
    region, genre_name, units,
    100 * units / nullif(sum(units) OVER (PARTITION BY region), 0) AS share_pct,
    100 * sum(units) OVER (PARTITION BY genre_name) / nullif(sum(units) OVER (), 0) AS world_share_pct
FROM (
    SELECT
        genre_name, coalesce(fsum(na_sales), 0) AS na, coalesce(fsum(eu_sales), 0) AS eu,
        coalesce(fsum(jp_sales), 0) AS jp, coalesce(fsum(other_sales), 0) AS other
    FROM {{labelled_sales}}
    GROUP BY genre_name
) UNPIVOT (units FOR region IN (na, eu, jp, other))

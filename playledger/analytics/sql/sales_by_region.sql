SELECT region, units, 100 * units / nullif(sum(units) OVER (), 0) AS share_pct
FROM (
    SELECT
        coalesce(fsum(na_sales), 0) AS na, coalesce(fsum(eu_sales), 0) AS eu,
        coalesce(fsum(jp_sales), 0) AS jp, coalesce(fsum(other_sales), 0) AS other
    FROM {{labelled_sales}}
) UNPIVOT (units FOR region IN (na, eu, jp, other))

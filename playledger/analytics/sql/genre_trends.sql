WITH shares AS (
    SELECT
        release_year, genre_name, sum(sold)::DOUBLE AS units,
        100 * units / nullif(sum(sum(sold)) OVER (PARTITION BY release_year), 0) AS share_pct
    FROM {{labelled_sales}}
    GROUP BY release_year, genre_name
)
SELECT s.*, p.share_pct AS previous_share_pct
FROM shares s
LEFT JOIN shares p ON p.release_year = s.release_year::BIGINT - 1 AND p.genre_name IS NOT DISTINCT FROM s.genre_name

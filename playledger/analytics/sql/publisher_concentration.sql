WITH publishers AS (
    SELECT
        release_year, genre_name, publisher_name, sum(sold) AS total,
        100 * total::DOUBLE / sum(sum(sold)) OVER (PARTITION BY release_year, genre_name) AS share_pct
    FROM {{labelled_sales}}
    WHERE publisher_name IS NOT NULL
    GROUP BY release_year, genre_name, publisher_name
    HAVING total > 0
)
SELECT
    release_year, genre_name, count(*) AS publisher_count, sum(total)::DOUBLE AS units,
    first(publisher_name ORDER BY total DESC, publisher_name) AS leader, max(share_pct) AS leader_share_pct,
    sum(share_pct * share_pct) AS herfindahl
FROM publishers
GROUP BY release_year, genre_name

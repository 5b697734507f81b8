WITH states AS (
    SELECT id, load_no, record_id, row(
        name, slug, released, rating, rating_top, ratings_count, metacritic, playtime, updated, esrb_rating
    ) AS content
    FROM (FROM raw_games UNION ALL BY NAME FROM {{load_winners}})
),
winners AS (
    SELECT
        record_id,
        CASE
            WHEN row_number() OVER game = 1 THEN 'inserted'
            WHEN lag(content) OVER game IS DISTINCT FROM content THEN 'changed'
            ELSE 'unchanged'
        END AS fate
    FROM states
    WINDOW game AS (PARTITION BY id ORDER BY load_no NULLS FIRST)
)
SELECT
    load_no, count(*) AS delivered_rows, count(*) - count(DISTINCT record_id) AS repeated_rows,
    count(DISTINCT record_id) FILTER (id IS NULL) AS rejected_rows,
    count(DISTINCT record_id) FILTER (id IS NOT NULL AND fate IS NULL) AS superseded_rows,
    count(DISTINCT record_id) FILTER (fate = 'inserted') AS inserted_rows,
    count(DISTINCT record_id) FILTER (fate = 'changed') AS changed_rows,
    count(DISTINCT record_id) FILTER (fate = 'unchanged') AS unchanged_rows
FROM game_feed
LEFT JOIN winners USING (record_id)
GROUP BY load_no

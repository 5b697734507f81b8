WITH given AS (
    SELECT game_name, attribute, value, count(*) AS row_count
    FROM {{labelled_sales}}
    UNPIVOT (value FOR attribute IN (genre_name, publisher_name, developer, esrb_rating))
    WHERE value <> ''
    GROUP BY game_name, attribute, value
)
SELECT
    game_name, attribute, count(*) AS value_count, first(value ORDER BY row_count DESC, value) AS usual_value,
    (sum(row_count) - max(row_count))::BIGINT AS dissenting_rows
FROM given
GROUP BY game_name, attribute
HAVING value_count > 1

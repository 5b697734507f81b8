WITH counted AS (
    SELECT 'raw_sales' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_sales)
        UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_games', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_games)
        UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_rows,
    counts[2] - counts[3] AS blank_rows, null_rows = 0 AS passed
FROM counted

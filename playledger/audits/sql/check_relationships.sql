SELECT *, count(*) AS orphan_rows
FROM (
    SELECT 'raw_game_genres' AS table_name, 'id' AS column_name, id::VARCHAR AS bad_value
    FROM raw_game_genres ANTI JOIN raw_games USING (id)
    UNION ALL
    SELECT 'raw_game_platforms', 'id', id::VARCHAR FROM raw_game_platforms ANTI JOIN raw_games USING (id)
    UNION ALL
    SELECT 'sales_stage', 'platform', platform FROM {{sales_stage}} ANTI JOIN platform_mapping ON platform = platform_code
)
GROUP BY ALL

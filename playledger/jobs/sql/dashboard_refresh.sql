SELECT *, 100 * units / nullif((SELECT units FROM {{sales_total}}), 0) AS share_pct
FROM (
    SELECT 'total' AS panel, 'all' AS label, units FROM {{sales_total}}
    UNION ALL SELECT 'top_game', game_name, units FROM {{top_games}}
    UNION ALL SELECT 'genre', genre_name, units FROM {{sales_genre_share}}
    UNION ALL SELECT 'manufacturer', manufacturer, units FROM {{sales_by_manufacturer}}
)
UNION ALL
SELECT 'region', region, units, share_pct FROM {{sales_by_region}}

SELECT game_name, list_sort(list(DISTINCT game_id)) AS game_ids, count(*) AS platform_count
FROM {{sales_stage}}
GROUP BY game_name
HAVING count(DISTINCT game_id) > 1

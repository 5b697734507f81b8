-- The accepted lines of every export as raw sales rows.
SELECT
    snapshot_no,
    max(text) FILTER (column_name = 'name') AS name,
    max(text) FILTER (column_name = 'platform') AS platform,
    max(number) FILTER (column_name = 'year_of_release') AS year_of_release,
    max(text) FILTER (column_name = 'genre') AS genre,
    max(text) FILTER (column_name = 'publisher') AS publisher,
    max(text) FILTER (column_name = 'developer') AS developer,
    max(text) FILTER (column_name = 'rating') AS rating,
    max(number) FILTER (column_name = 'na_sales') AS na_sales,
    max(number) FILTER (column_name = 'eu_sales') AS eu_sales,
    max(number) FILTER (column_name = 'jp_sales') AS jp_sales,
    max(number) FILTER (column_name = 'other_sales') AS other_sales,
    max(number) FILTER (column_name = 'global_sales') AS global_sales,
    max(number) FILTER (column_name = 'critic_score') AS critic_score,
    max(number) FILTER (column_name = 'critic_count') AS critic_count,
    max(text) FILTER (column_name = 'user_score') AS user_score,
    max(number) FILTER (column_name = 'user_count') AS user_count
FROM {{export_cells}}
ANTI JOIN {{csv_rejects}} USING (file_id, line_no)
GROUP BY snapshot_no, file_id, line_no

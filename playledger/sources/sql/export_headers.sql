SELECT
    snapshot_no, file_id, [lower(f) FOR f IN fields] AS header,
    coalesce(list_sort([h FOR h IN header IF list_contains(wanted, h)]) = list_sort(wanted), false) AS is_complete
FROM {{split_lines}}, (SELECT [
    'name', 'platform', 'year_of_release', 'genre', 'publisher', 'developer', 'rating', 'na_sales', 'eu_sales',
    'jp_sales', 'other_sales', 'global_sales', 'critic_score', 'critic_count', 'user_score', 'user_count'
] AS wanted)
WHERE line_no = 1

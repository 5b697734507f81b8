SELECT DISTINCT s.name AS sales_name, g.id
FROM raw_sales s
JOIN raw_games g ON lower(trim(s.name, ' ')) = lower(trim(g.name, ' '))
WHERE trim(s.name, ' ') <> ''

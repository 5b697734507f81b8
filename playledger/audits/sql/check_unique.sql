SELECT table_name, column_name, value AS bad_value, count(*) AS occurrences
FROM {{checked_values}}
JOIN {{declared_checks}} USING (table_name, column_name)
WHERE check_name = 'unique' AND value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

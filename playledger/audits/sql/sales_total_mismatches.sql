SELECT
    trim(name, ' ') AS game_name, trim(platform, ' ') AS platform,
    source_total::DOUBLE AS source_units, regions_total::DOUBLE AS computed_units
FROM (SELECT *, round(global_sales::DECIMAL(30, 12), 2) AS source_total FROM {{ranked_sales}} WHERE preference = 1)
WHERE (source_total IS NULL) <> (regions_total IS NULL) OR abs(source_total - regions_total) > 0.02

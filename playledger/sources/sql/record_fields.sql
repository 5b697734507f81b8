-- The typed fields of a relation records that the including statement defines.
SELECT
    * EXCLUDE (record),
    if(json_type(record, 'id') LIKE '%BIGINT', try_cast(record ->> 'id' AS BIGINT), NULL) AS id,
    if(json_type(record, 'name') = 'VARCHAR', record ->> 'name', NULL) AS name,
    if(json_type(record, 'slug') = 'VARCHAR', record ->> 'slug', NULL) AS slug,
    if(json_type(record, 'released') = 'VARCHAR', record ->> 'released', NULL) AS released,
    if(json_type(record, 'rating') SIMILAR TO 'U?BIGINT|DOUBLE', try_cast(record ->> 'rating' AS DOUBLE), NULL)
        AS rating,
    if(json_type(record, 'rating_top') LIKE '%BIGINT', try_cast(record ->> 'rating_top' AS BIGINT), NULL)
        AS rating_top,
    if(json_type(record, 'ratings_count') LIKE '%BIGINT', try_cast(record ->> 'ratings_count' AS BIGINT), NULL)
        AS ratings_count,
    if(json_type(record, 'metacritic') LIKE '%BIGINT', try_cast(record ->> 'metacritic' AS BIGINT), NULL)
        AS metacritic,
    if(json_type(record, 'playtime') LIKE '%BIGINT', try_cast(record ->> 'playtime' AS BIGINT), NULL) AS playtime,
    if(json_type(record, 'updated') = 'VARCHAR', record ->> 'updated', NULL) AS updated,
    if(json_type(record, '$.esrb_rating.name') = 'VARCHAR', record ->> '$.esrb_rating.name', NULL) AS esrb_rating,
    [
        if(json_type(g, 'name') = 'VARCHAR', g ->> 'name', NULL)
        FOR g IN coalesce(json_extract(record, '$.genres[*]'), [])
    ] AS genres,
    [
        if(json_type(p, '$.platform.name') = 'VARCHAR', p ->> '$.platform.name', NULL)
        FOR p IN coalesce(json_extract(record, '$.parent_platforms[*]'), [])
    ] AS platforms,
    if(json_type(record, 'reviews_count') LIKE '%BIGINT', try_cast(record ->> 'reviews_count' AS BIGINT), NULL)
        AS reviews_count,
    if(json_type(record, 'tba') = 'BOOLEAN', (record ->> 'tba') = 'true', NULL) AS tba
FROM records

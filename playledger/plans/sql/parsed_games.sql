-- The rows of raw_games with their dates parsed, each null if it is invalid.
SELECT
    *,
    CASE WHEN regexp_full_match(released, '\d{4}-\d\d-\d\d') AND released NOT LIKE '0000%'
        THEN try_cast(released AS DATE)
    END AS release_date,
    CASE WHEN updated NOT LIKE '0000%' AND regexp_full_match(
        updated, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
    )
        THEN try_cast(regexp_extract(updated, '^.{19}(\.\d{1,6})?') AS TIMESTAMP) - to_minutes(
            CASE updated[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
            * coalesce(60 * try_cast(updated[-5:-4] AS INT) + try_cast(updated[-2:] AS INT), 0)
        )
    END AS updated_at
FROM raw_games

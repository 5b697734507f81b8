-- Every archived line with its unquoted fields, null if it is empty or its quoting is broken.
SELECT
    *,
    CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM (SELECT * REPLACE (if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS line_text) FROM sales_csv)

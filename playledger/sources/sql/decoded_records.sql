-- The accepted records, with the two fields that only later crawls deliver.
WITH records AS {{json_records}}
SELECT * FROM {{record_fields}}

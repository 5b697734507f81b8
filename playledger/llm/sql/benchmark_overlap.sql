WITH docs AS {{plain_words}},
items AS (
    SELECT item_id::VARCHAR AS item_id, row_number() OVER () AS item_row, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark WHERE text IS NOT NULL),
item_windows AS (
    SELECT item_id, item_row, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: {item_word: i, phrase: array_to_string(words[i:i + size - 1], ' ')}), recursive := true)
    FROM items WHERE size > 0),
doc_windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: {word: i, phrase: array_to_string(words[i:i + size - 1], ' ')}), recursive := true)
    FROM docs, (SELECT DISTINCT size FROM item_windows)),
found AS (SELECT * FROM doc_windows JOIN item_windows USING (phrase)),
hit AS (
    SELECT doc_id, count(DISTINCT covered) AS n_hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(word, word + size)) AS covered FROM found) GROUP BY doc_id),
runs AS (
    SELECT doc_id, count(*) + size - 1 AS n_words
    FROM (SELECT *, word - row_number() OVER (PARTITION BY doc_id, item_row, word - item_word ORDER BY word) AS run
          FROM found)
    GROUP BY doc_id, item_row, size, word - item_word, run)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated,
    coalesce((SELECT max(n_words) FROM runs WHERE runs.doc_id = docs.doc_id), 0) AS longest_match
FROM docs LEFT JOIN hit USING (doc_id)

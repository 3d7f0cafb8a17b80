WITH texts AS (
    SELECT doc_id, item_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
-- places: each word of each text, with the twelve that follow it
places AS MATERIALIZED (
    SELECT doc_id, item_id, place, n_words,
        list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (
        SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts
    )
),
windows AS (SELECT DISTINCT item_id, run FROM places WHERE doc_id IS NULL AND len(run) = least(n_words, 13)),
runs AS (
    SELECT doc_id, place, run[:width] AS run
    FROM places, (SELECT DISTINCT len(run) AS width FROM windows) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS words_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL

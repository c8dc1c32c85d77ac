WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text),
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT list(DISTINCT least(len(words), 10)) AS sizes FROM split WHERE is_item AND len(words) > 0
), sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 10)], (SELECT sizes FROM sizes))) AS size
    FROM split WHERE len(words) > 0
), windows AS (
    SELECT doc_id, item_id, is_item, size,
           unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)])
               AS phrase
    FROM sized
), hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.place, found.place + found.size)) AS word
    FROM windows found JOIN windows item ON item.phrase = found.phrase AND item.is_item AND NOT found.is_item
), leaks AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN leaks USING (doc_id)
WHERE NOT is_item

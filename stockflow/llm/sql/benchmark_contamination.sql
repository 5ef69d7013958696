WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
sized AS (
    SELECT *, least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
    UNION ALL
    SELECT *, unnest((SELECT list(DISTINCT least(len(words), 10))
                      FROM split WHERE is_item AND len(words) > 0))
    FROM split WHERE NOT is_item
),
windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM sized
),
hit_words AS (
    SELECT document.id, item.id AS item_id,
           unnest(range(document.start, document.start + document.size)) AS place
    FROM windows AS document JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT document.is_item
),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item

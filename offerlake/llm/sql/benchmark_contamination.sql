-- Every stretch of every document is compared with every window of its length.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
    ) AS passage
    FROM worded WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT doc_id, size, first, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, size ORDER BY first ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS passage
    FROM (SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first
          FROM worded WHERE NOT is_item),
        (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
          FROM stretches JOIN windows USING (passage, size))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item

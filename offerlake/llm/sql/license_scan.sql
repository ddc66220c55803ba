-- The exact places of the four common names.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(phrase, label) AS (VALUES
    (['gnu', 'general', 'public', 'license'], 'gpl'),
    (['apache', 'license'], 'apache'),
    (['cc', 'by'], 'cc-by'),
    (['mit', 'license'], 'mit')
), places AS (
    SELECT doc_id, label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS word
    FROM worded JOIN phrases ON list_has_all(words, phrase)
)
SELECT doc_id, n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words

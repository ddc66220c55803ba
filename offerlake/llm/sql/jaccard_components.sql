-- The overlap of every pair that shares a shingle, then the transitive closure of the links.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), postings AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
        SELECT DISTINCT doc_id,
            concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                  generate_subscripts(words, 1) AS place FROM worded)
        WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n - 2, 1)
    )
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM postings x JOIN postings y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id,
    (SELECT count(*) FROM postings WHERE postings.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = documents.doc_id) AS component_id
FROM documents

-- The three generic kinds. A match is taken with the text before it, whose length places it.
WITH kinds(rank, kind, pattern) AS (VALUES
    (1, 'assign', '(?i:(password|passwd|secret|token|api_?key))'
        || '["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)'),
    (2, 'access', 'AKIA[A-Z0-9]+'),
    (3, 'hex', '[0-9a-f]+')
), listed AS (
    SELECT doc_id, rank, kind, pattern, regexp_extract_all(text, pattern) AS found,
        regexp_extract_all(text, '(?s:.*?)' || pattern) AS strides
    FROM documents, kinds
), matches AS (
    SELECT *, sum(length(stride)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
    FROM (SELECT doc_id, rank, kind, pattern, unnest(found) AS value, unnest(strides) AS stride,
              generate_subscripts(found, 1) AS number
          FROM listed)
), spans AS (
    SELECT doc_id, rank, kind, stop - length(value) AS start, stop FROM matches
    WHERE CASE kind
        WHEN 'assign' THEN length(regexp_extract(value, pattern, 2)) >= 12
        WHEN 'access' THEN length(value) >= 18
        ELSE length(value) >= 16
    END
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rank), ''))
        AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id

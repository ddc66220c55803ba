-- The four base kinds. A match is taken with the text before it, whose length places it.
WITH kinds(rank, kind, pattern) AS (VALUES
    (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
    (2, 'ip', '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)'),
    (3, 'card', '[0-9]([\x20-]?[0-9])+'),
    (4, 'phone', '\+[0-9][\x20().0-9-]+[0-9]')
), listed AS (
    SELECT doc_id, rank, kind, regexp_extract_all(text, pattern) AS found,
        regexp_extract_all(text, '(?s:.*?)' || pattern) AS strides
    FROM documents, kinds
), matches AS (
    SELECT *, sum(length(stride)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop,
        list_reverse(regexp_extract_all(value, '[0-9]'))::INT[] AS digits
    FROM (SELECT doc_id, rank, kind, unnest(found) AS value, unnest(strides) AS stride,
              generate_subscripts(found, 1) AS number
          FROM listed)
), spans AS (
    SELECT doc_id, rank, kind, stop - length(value) AS start, stop FROM matches
    WHERE CASE kind
        WHEN 'ip' THEN list_max(string_split(value, '.')::DOUBLE[]) <= 255
        WHEN 'card' THEN len(digits) BETWEEN 14 AND 19 AND list_sum(
            [if(i % 2 = 1, digits[i], 2 * digits[i] % 10 + digits[i] // 5)
             FOR i IN range(1, len(digits) + 1)]) % 10 = 0
        WHEN 'phone' THEN len(digits) BETWEEN 10 AND 15
        ELSE true
    END
)
SELECT doc_id,
    count(*) FILTER (kind = 'email') AS n_email,
    count(*) FILTER (kind = 'ip') AS n_ip,
    count(*) FILTER (kind = 'card') AS n_card,
    count(*) FILTER (kind = 'phone') AS n_phone,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rank), ''))
        AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id

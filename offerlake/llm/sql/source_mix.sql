-- Sizes and targets. Sources fill up in order of size per weight, and the share of a unit of
-- weight is the highest that any number of full sources leaves for the others.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (2 * sum(source_size) OVER rest - sum(source_size) OVER () / 2) / sum(weight) OVER rest
        AS level
    FROM sources WINDOW rest AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source

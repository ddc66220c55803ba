-- The verdicts from loading at once each day's first delivery, and all deliveries.
WITH eligible AS MATERIALIZED (
    SELECT file_name, portal, file_date, arrived_at,
        1 = row_number() OVER (PARTITION BY portal, file_date ORDER BY arrived_at, file_name) AS is_first
    FROM {{file_manifest}} JOIN landing_files USING (file_name)
    WHERE file_date IS NOT NULL
        AND regexp_full_match(file_name, '(pracuj|nofluff|joinit|protocol)_\d{8}_\d{6}\.json')
), earlier AS (
    WITH landing_files AS (SELECT file_name, arrived_at FROM eligible WHERE is_first)
    SELECT record_id, verdict FROM {{judged_records}}
), later AS (SELECT record_id, verdict FROM {{judged_records}})
SELECT record_id, file_name, portal, file_date,
    if(is_first, earlier.verdict, NULL) AS verdict_before,
    coalesce(later.verdict, 'SUPERSEDED') AS verdict_after,
    (verdict_after = 'ADMITTED')::BIGINT AS bronze_rows
FROM landing_records JOIN eligible USING (file_name)
LEFT JOIN earlier USING (record_id) LEFT JOIN later USING (record_id)

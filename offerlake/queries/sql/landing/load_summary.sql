-- Successful loads and their daily totals.
WITH loads AS (
    SELECT file_date, portal, file_id, coalesce(records_inserted, 0) AS inserted,
           coalesce(records_skipped, 0) AS skipped, coalesce(records_errors, 0) AS errors
    FROM audit_file_log
    WHERE status IN ('SUCCESS', 'SUCCESS_EMPTY') AND file_date IS NOT NULL
)
FROM loads
UNION ALL
SELECT file_date, 'SUMA', NULL, sum(inserted)::BIGINT, sum(skipped)::BIGINT, sum(errors)::BIGINT
FROM loads GROUP BY 1

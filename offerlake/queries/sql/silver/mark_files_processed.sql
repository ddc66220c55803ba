-- The audit log after the files in Silver are flagged.
WITH judged AS (
    SELECT *, is_processed_to_silver IS FALSE AND records_total > 0
              AND status IN ('SUCCESS', 'SUCCESS_EMPTY')
              AND file_name IN (
                  SELECT file_name FROM audit_file_log SEMI JOIN silver_offers ON bronze_file_id = file_id
              ) AS updated
    FROM audit_file_log
)
SELECT file_id, file_name, status, updated OR is_processed_to_silver AS is_processed_to_silver,
       if(updated, TIMESTAMP '2026-04-04 21:00:00', processed_to_silver_at) AS processed_to_silver_at, updated
FROM judged

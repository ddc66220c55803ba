-- The verdicts counted per file.
SELECT file_name, portal, file_date, count(*) AS records_total,
       count(*) FILTER (verdict = 'ADMITTED') AS records_inserted,
       count(*) FILTER (verdict IN ('REPEAT', 'UNDATED')) AS records_skipped,
       count(*) FILTER (verdict = 'ERROR') AS records_errors,
       if(records_errors > 0, 'ERROR', if(records_inserted = 0, 'SUCCESS_EMPTY', 'SUCCESS')) AS status
FROM {{judged_records}}
GROUP BY 1, 2, 3

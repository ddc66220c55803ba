-- Each calendar day of the backlog, graded. Earlier loads are left out of the audit log.
WITH no_loads AS (FROM audit_file_log LIMIT 0),
files AS (
    SELECT file_date AS run_date, count(*) AS delivered, count_if(
        file_name IN (SELECT file_name FROM {{delivered_records}} WHERE doc IS NULL)) AS failed
    FROM {{file_manifest}} WHERE selected GROUP BY 1
), built AS (
    SELECT DISTINCT offer_date AS run_date, offers AS stored, gate_passed AS passed
    FROM (WITH audit_file_log AS (FROM no_loads) FROM {{refreshed_backlog}})
)
SELECT run_date, (4 - coalesce(delivered, 0))::INT AS missing_sources, coalesce(failed, 0)::INT AS failed_loads,
       coalesce(stored, 0) AS offers, coalesce(passed, true) AS gate_passed,
       CASE WHEN failed_loads > 0 OR NOT gate_passed OR delivered IS NULL THEN 'ERROR'
            ELSE if(delivered = 4, 'SUCCESS', 'PARTIAL_SUCCESS') END AS status
FROM (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM files)
LEFT JOIN files USING (run_date) LEFT JOIN built USING (run_date)

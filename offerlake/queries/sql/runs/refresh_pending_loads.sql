-- A full build, with each date's loads told apart by when they were made.
WITH loads AS (
    SELECT offer_date, count(DISTINCT file_id) FILTER (NOT is_old) AS new_loads,
        count(*) FILTER (is_old) AS offers_before
    FROM {{offer_headers}}
    JOIN (SELECT file_id, coalesce(loaded_at < '2026-03-25', false) AS is_old FROM audit_file_log)
        ON file_id = bronze_file_id
    GROUP BY ALL
), sources AS (
    SELECT offer_date, count(*) AS delivered, bool_and(is_loaded) AS all_loaded
    FROM (SELECT file_date AS offer_date, portal,
              bool_or(status IN ('SUCCESS', 'SUCCESS_EMPTY', 'PARTIAL')) AS is_loaded
          FROM audit_file_log WHERE portal IN ('pracuj', 'nofluff', 'joinit', 'protocol') GROUP BY ALL)
    GROUP BY ALL
), built AS MATERIALIZED {{refreshed_dates}}
SELECT offer_date, new_loads, least(new_loads, 1) AS runs,
    CASE WHEN new_loads = 0 THEN NULL WHEN NOT (all_loaded AND gate_passed) THEN 'ERROR'
        ELSE if(delivered = 4, 'SUCCESS', 'PARTIAL_SUCCESS') END AS status,
    offers_before, totals.* EXCLUDE (offer_date)
FROM {{date_totals}} totals JOIN loads USING (offer_date) JOIN sources USING (offer_date)

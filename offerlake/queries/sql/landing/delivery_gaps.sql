-- Each due day's best delivery. An outage reaches from the good day before it to the one after.
WITH deliveries AS MATERIALIZED (
    SELECT portal, file_date, arrived_at AS time, CASE
        WHEN records = 0 THEN 3
        WHEN file_name IN (SELECT file_name FROM {{delivered_records}} WHERE doc IS NULL) THEN 2
        ELSE 1 END AS grade
    FROM {{file_manifest}} JOIN landing_files USING (file_name) WHERE selected
    UNION ALL
    SELECT portal, file_date, loaded_at, if(status IN ('SUCCESS', 'SUCCESS_EMPTY', 'PARTIAL'), 1, 4)
    FROM audit_file_log
    WHERE file_date IS NOT NULL AND portal IN ('pracuj', 'nofluff', 'joinit', 'protocol')
), span AS (SELECT min(file_date) AS first_day, max(file_date) AS last_day FROM deliveries),
days AS (
    SELECT portal, file_date, coalesce(min(grade), 5) AS best,
           min(time::DATE) FILTER (grade = 1) - file_date AS late
    FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS file_date FROM span)
    CROSS JOIN (SELECT unnest(['pracuj', 'nofluff', 'joinit', 'protocol']) AS portal)
    LEFT JOIN deliveries USING (portal, file_date)
    GROUP BY 1, 2
)
SELECT portal, file_date, ['LATE', 'UNREADABLE', 'EMPTY', 'FAILED', 'ABSENT'][best] AS problem,
       late::INT AS days_late,
       if(best = 1, NULL,
          coalesce(min(if(best = 1, file_date, NULL)) OVER (PARTITION BY portal ORDER BY file_date DESC), last_day + 1)
          - coalesce(max(if(best = 1, file_date, NULL)) OVER (PARTITION BY portal ORDER BY file_date), first_day - 1)
          - 1)::INT AS outage_days
FROM days, span
QUALIFY best > 1 OR late > 0

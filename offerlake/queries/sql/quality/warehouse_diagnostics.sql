-- The rows of each diagnostic list per date. A row without a name is one that was checked.
WITH listed(layer, view_name, report_date) AS MATERIALIZED (
    SELECT 'silver', * FROM {{built_silver}}
    UNION ALL SELECT 'bronze', NULL, loaded_at::DATE FROM {{raw_rows}}
    UNION ALL SELECT 'bronze', 'missing_fields', load_date FROM {{missing_fields}}
    UNION ALL SELECT 'bronze', 'duplicate_offers', load_date FROM {{duplicate_offers}}
    UNION ALL SELECT 'bronze', 'unmapped_schedules', loaded_at::DATE
    FROM {{unmapped_schedules}} JOIN {{raw_rows}} USING (portal, raw_id)
)
SELECT view_name, report_date, count(*) AS findings,
       max(if(view_name IS NULL, count(*), 0)) OVER (PARTITION BY layer, report_date) AS offers_checked
FROM listed
GROUP BY layer, view_name, report_date
QUALIFY view_name IS NOT NULL

-- The size of each warning list on the latest dates.
WITH bronze(warning_name, day) AS (
    SELECT 'bronze_raw_offers_check', load_date FROM {{missing_fields}}
    UNION ALL SELECT 'bronze_double_offers', load_date FROM {{duplicate_offers}}
), silver(warning_name, day) AS (
    SELECT 'silver_benefits', offer_date FROM {{unmatched_benefits}}
    UNION ALL SELECT 'silver_tech', offer_date FROM {{unmatched_technologies}}
    UNION ALL SELECT 'silver_salaries', offer_date FROM {{incomplete_salaries}}
    UNION ALL SELECT 'silver_specs', offer_date FROM {{unmatched_specs}}
    UNION ALL SELECT 'silver_' || label_kind || 's', offer_date FROM {{unknown_labels}}
    UNION ALL SELECT 'silver_schedules', unnest([offer_date FOR x IN schedules IF x IS NULL]) FROM silver_offers
)
SELECT warning_name, count(*) AS total_rows, least(count(*), 10000) AS extracted_rows
FROM (FROM bronze WHERE day = (SELECT max(loaded_at)::DATE FROM {{raw_rows}})
      UNION ALL FROM silver WHERE day = (SELECT max(offer_date) FROM silver_offers))
GROUP BY 1

-- The rows of all facts, built from the dates that pass the gate.
WITH passed AS MATERIALIZED (FROM silver_offers ANTI JOIN {{quality_gate}} USING (offer_date))
FROM (
    WITH silver_offers AS (FROM passed)
    SELECT 'day_offers' AS fact_name, * FROM {{day_offers}}
    UNION ALL BY NAME SELECT 'day_offers_loc' AS fact_name, * FROM {{day_offers_loc}}
    UNION ALL BY NAME SELECT 'day_technologies' AS fact_name, * FROM {{day_technologies}}
    UNION ALL BY NAME SELECT 'day_benefits' AS fact_name, * FROM {{day_benefits}}
    UNION ALL BY NAME SELECT 'day_salaries' AS fact_name, * FROM {{day_salaries}}
    UNION ALL BY NAME SELECT 'month_offers' AS fact_name, * FROM {{month_offers}}
    UNION ALL BY NAME SELECT 'month_offers_loc' AS fact_name, * FROM {{month_offers_loc}}
    UNION ALL BY NAME SELECT 'month_salaries' AS fact_name, * FROM {{month_salaries}}
    UNION ALL BY NAME SELECT 'year_offers' AS fact_name, * FROM {{year_offers}}
    UNION ALL BY NAME SELECT 'year_offers_loc' AS fact_name, * FROM {{year_offers_loc}}
    UNION ALL BY NAME SELECT 'year_salaries' AS fact_name, * FROM {{year_salaries}}
)

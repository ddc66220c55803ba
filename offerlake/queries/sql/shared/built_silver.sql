-- Silver as built from the raw tables: a row per finding, and one without a name per offer.
WITH built AS MATERIALIZED {{normalised_offers}}
FROM (
    WITH silver_offers AS (FROM built),
    silver_technologies AS (SELECT 0 AS mention_id, offer_id, unnest(technologies, max_depth := 2) FROM built),
    silver_salaries AS (
        SELECT 0 AS salary_id, * EXCLUDE (offer_date)
        FROM (SELECT offer_id, unnest(salaries, max_depth := 2) FROM built))
    SELECT NULL AS view_name, offer_date FROM silver_offers
    UNION ALL SELECT 'unmatched_benefits', offer_date FROM {{unmatched_benefits}}
    UNION ALL SELECT 'unmatched_technologies', offer_date FROM {{unmatched_technologies}}
    UNION ALL SELECT 'unmatched_specs', offer_date FROM {{unmatched_specs}}
    UNION ALL SELECT 'unknown_labels', offer_date FROM {{unknown_labels}}
    UNION ALL SELECT 'incomplete_salaries', offer_date FROM {{incomplete_salaries}}
    UNION ALL SELECT 'rejected_offers', offer_date FROM {{rejected_offers}}
    UNION ALL SELECT 'rejected_offers_loc', offer_date FROM {{rejected_offers_loc}}
)

-- Accepted rows in the common, cleaned columns.
WITH texts AS (
    SELECT 'pracuj' AS portal, raw_id, employment_type, job_modes, NULL::TEXT AS job_modes_2,
           job_contract, job_schedule, specialization, employer_address
    FROM raw_offers_pracuj
    UNION ALL BY NAME
    SELECT 'nofluff' AS portal, raw_id, job_level AS employment_type, job_modes, job_modes_2
    FROM raw_offers_nofluff
    UNION ALL BY NAME
    SELECT 'joinit' AS portal, raw_id, seniority AS employment_type, job_mode AS job_modes,
           job_contract, job_schedule, specialization, location_city AS city,
           location_region AS region, location_country AS country
    FROM raw_offers_joinit
    UNION ALL BY NAME
    SELECT 'protocol' AS portal, raw_id, offer_level AS employment_type, offer_modes AS job_modes,
           offer_location AS employer_address
    FROM raw_offers_protocol
)
SELECT * EXCLUDE (url)
FROM {{accepted_rows}}
JOIN (SELECT portal, raw_id, nullif(trim(COLUMNS(* EXCLUDE (portal, raw_id)), ' '), '') FROM texts)
USING (portal, raw_id)

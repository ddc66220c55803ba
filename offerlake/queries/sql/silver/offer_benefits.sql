-- Distinct benefit names.
WITH lists(portal, raw_id, items) AS (
    SELECT 'pracuj', raw_id, benefits FROM raw_offers_pracuj
    UNION ALL SELECT 'nofluff', raw_id, unnest([office_benefits, benefits]) FROM raw_offers_nofluff
    UNION ALL SELECT 'protocol', raw_id, offer_benefits FROM raw_offers_protocol
)
SELECT DISTINCT *
FROM (SELECT portal, raw_id, trim(unnest(items), ' ') AS benefit_name FROM lists)
WHERE benefit_name NOT IN ('', 'N/A')

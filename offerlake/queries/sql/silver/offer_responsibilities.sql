-- Distinct duty texts.
WITH lists(portal, raw_id, items) AS (
    SELECT 'pracuj', raw_id, responsibilities FROM raw_offers_pracuj
    UNION ALL SELECT 'nofluff', raw_id, responsibilities FROM raw_offers_nofluff
    UNION ALL SELECT 'protocol', raw_id, offer_responsibilities FROM raw_offers_protocol
)
SELECT DISTINCT *, 1 AS requirement_type_id
FROM (SELECT portal, raw_id, trim(unnest(items), ' ') AS responsibility_text FROM lists)
WHERE responsibility_text NOT IN ('', 'N/A')

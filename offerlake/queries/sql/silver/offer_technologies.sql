-- Distinct technology names per requirement type.
WITH lists(portal, raw_id, items) AS (
    SELECT 'pracuj', raw_id, [technology_expected, technology_optional] FROM raw_offers_pracuj
    UNION ALL SELECT 'nofluff', raw_id, [technology_expected, technology_optional] FROM raw_offers_nofluff
    UNION ALL SELECT 'joinit', raw_id, [[item.name FOR item IN tech_stack]] FROM raw_offers_joinit
    UNION ALL SELECT 'protocol', raw_id, [tech_required, tech_optional] FROM raw_offers_protocol
)
SELECT DISTINCT *
FROM (SELECT portal, raw_id, trim(unnest(items[need]), ' ') AS technology_name, need AS requirement_type_id
      FROM (SELECT *, unnest([1, 2]) AS need FROM lists))
WHERE technology_name NOT IN ('', 'N/A')

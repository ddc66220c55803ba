-- Requirement texts, made distinct before their bullets are removed.
WITH lists(portal, raw_id, items) AS (
    SELECT 'pracuj', raw_id, [requirements_expected, requirements_optional] FROM raw_offers_pracuj
    UNION ALL SELECT 'nofluff', raw_id, [requirements_expected, requirements_optional] FROM raw_offers_nofluff
    UNION ALL SELECT 'protocol', raw_id, [offer_requirements, offer_nice_to_have] FROM raw_offers_protocol
)
SELECT portal, raw_id, trim(replace(text, '•', ''), ' ') AS requirement_text, need AS requirement_type_id
FROM (SELECT DISTINCT portal, raw_id, trim(unnest(items[need]), ' ') AS text, need
      FROM (SELECT *, unnest([1, 2]) AS need FROM lists))
WHERE text NOT IN ('', 'N/A')

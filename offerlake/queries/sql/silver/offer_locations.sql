-- Distinct places that have a city.
WITH places(portal, raw_id, place, is_skipped) AS (
    SELECT 'pracuj', raw_id,
           [regexp_extract(text, '^(?:[^(]*,[[:space:]]*)?([^(]*)', 1),
            regexp_extract(text, '\(([^)]+)\)[^(]*$', 1), 'PL'],
           false
    FROM (SELECT raw_id, replace(employer_address, 'Company location: ', '') AS text FROM raw_offers_pracuj)
    UNION ALL
    SELECT 'nofluff', raw_id, [regexp_extract(text, '^[^,\n]*'), NULL, 'PL'],
           regexp_matches(lower(text), '\d|zdalna|remote|n/a|^ *(poland|polska) *$')
    FROM (SELECT raw_id, unnest(employer_address) AS text FROM raw_offers_nofluff)
    UNION ALL
    SELECT 'joinit', raw_id, [location_city, location_region, upper(location_country)],
           regexp_matches(location_city, '\d|(?i:remote|hybrid)|^ *Poland *$')
    FROM raw_offers_joinit
    UNION ALL
    SELECT 'protocol', raw_id, [split(offer_location, ',')[1], split(offer_location, ',')[2], 'PL'],
           regexp_matches(lower(offer_location), '\d|abroad')
    FROM raw_offers_protocol
)
SELECT DISTINCT portal, raw_id, cleaned[1] AS city, cleaned[2] AS region, cleaned[3] AS country
FROM (SELECT *, [nullif(trim(part, ' '), '') FOR part IN place] AS cleaned FROM places)
WHERE NOT is_skipped AND cleaned[1] IS NOT NULL

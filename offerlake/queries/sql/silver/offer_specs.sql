-- Distinct specialisation names; only nofluff's stay untrimmed.
WITH names(portal, raw_id, specialization_name) AS (
    SELECT 'pracuj', raw_id, trim(unnest(split(replace(specialization, '&amp;', ','), ',')), ' ')
    FROM raw_offers_pracuj
    UNION SELECT 'nofluff', raw_id, unnest(specialization) FROM raw_offers_nofluff
    UNION SELECT 'joinit', raw_id, trim(specialization, ' ') FROM raw_offers_joinit
)
FROM names WHERE trim(specialization_name, ' ') NOT IN ('', 'N/A')

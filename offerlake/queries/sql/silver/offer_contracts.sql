-- Distinct contract types from contract lists and pay entries.
WITH rules(place, label, words) AS (VALUES
    (1, 'B2B', 'b2b'),
    (2, 'UoP', '(?s)umow.*pracę|contract of employ|permanent|uop'),
    (3, 'Umowa zlecenie', 'zlecen|mandate'),
    (4, 'Umowa o dzieło', 'dzieło|specific-task'),
    (5, 'Umowa o staż', 'staż|praktyk|internship|apprenticeship'),
    (6, 'Umowa na zastępstwo', 'zastępstwo|temporary|substitution')
), texts(portal, raw_id, text) AS (
    SELECT 'pracuj', raw_id, unnest(split(job_contract, ',')) FROM raw_offers_pracuj
    UNION ALL SELECT 'nofluff', raw_id, contract_type FROM {{salaries_nofluff}}
    UNION ALL SELECT 'joinit', raw_id, unnest(split(job_contract, ',')) FROM raw_offers_joinit
    UNION ALL SELECT 'protocol', raw_id, unnest(salary_info).contract_type FROM raw_offers_protocol
)
SELECT DISTINCT portal, raw_id,
       coalesce((SELECT min_by(label, place) FROM rules WHERE regexp_matches(part, words)), part) AS contract_name
FROM (SELECT *, lower(trim(text, ' ')) AS part FROM texts)
WHERE part NOT IN ('', 'any') AND NOT (portal = 'protocol' AND contains(part, 'n/a'))

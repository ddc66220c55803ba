-- One level per seniority text: that of the first rule that it meets.
WITH rules(place, label, words) AS (VALUES
    (1, 'Trainee', 'trainee|praktykant|stażyst|asystent|assistant'),
    (2, 'Junior', 'junior|młodszy|młodsza'),
    (3, 'Senior', 'senior|starszy|starsza'),
    (4, 'Expert', 'expert|ekspert'),
    (5, 'Mid', 'mid|regular|specialist|specjalista|specjalistka'),
    (6, 'Lead', 'team manager|lead|head'),
    (7, 'Manager', 'manager|kierownik|kierowniczka|koordynator|menedżer|supervisor|c-level'),
    (8, 'Director', 'director|dyrektor|executive')
), lists(portal, raw_id, items) AS (
    SELECT 'pracuj', raw_id, split(employment_type, ',') FROM raw_offers_pracuj
    UNION ALL SELECT 'nofluff', raw_id, [job_level] FROM raw_offers_nofluff
    UNION ALL SELECT 'joinit', raw_id, [seniority] FROM raw_offers_joinit
    UNION ALL SELECT 'protocol', raw_id, split(offer_level, '•') FROM raw_offers_protocol
)
SELECT portal, raw_id,
       coalesce((SELECT min_by(label, place) FROM rules WHERE regexp_matches(part, words)), part) AS level_name
FROM (SELECT portal, raw_id, lower(trim(unnest(items), ' ')) AS part FROM lists)
WHERE part NOT IN ('', 'n/a')

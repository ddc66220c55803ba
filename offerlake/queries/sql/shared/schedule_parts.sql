-- Each working-time text with its schedule, or null if it meets no rule.
WITH rules(place, label, words) AS (VALUES
    (1, 'Pełny etat', 'full|pełny'),
    (2, 'Część etatu', 'part|część'),
    (3, 'Zlecenie / Freelance', 'freelance'),
    (4, 'Praca tymczasowa', 'additional|temporary|dodatkow|tymczasow'),
    (5, 'Staż', 'internship|practice')
), parts(portal, raw_id, part) AS (
    SELECT 'pracuj', raw_id, lower(trim(unnest(split(job_schedule, ',')), ' ')) FROM raw_offers_pracuj
    UNION ALL SELECT 'joinit', raw_id, lower(trim(job_schedule, ' ')) FROM raw_offers_joinit
)
SELECT *, (SELECT min_by(label, place) FROM rules WHERE regexp_matches(part, words)) AS schedule_name
FROM parts
WHERE part NOT IN ('', 'n/a')

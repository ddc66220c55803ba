-- Distinct work modes by each portal's own rules and fallback.
WITH rules(board, place, label, words) AS (VALUES
    ('pracuj', 1, 'Remote', 'zdalna|home office'),
    ('pracuj', 2, 'Hybrid', 'hybryd|hybrid'),
    ('pracuj', 3, 'Mobile', 'mobiln|mobile'),
    ('nofluff', 1, 'Remote', 'zdalna'),
    ('nofluff', 2, 'Hybrid', 'hybryd'),
    ('protocol', 1, 'Remote', 'zdalna|remote'),
    ('protocol', 2, 'Hybrid', 'hybrid|hybryd'),
    ('protocol', 3, 'Office', 'stacjona|office'),
    ('protocol', 4, 'Mobile', 'mobil')
), parts(portal, raw_id, whole, part) AS (
    SELECT 'pracuj', raw_id, job_modes, unnest(split(job_modes, ',')) FROM raw_offers_pracuj
    UNION ALL SELECT 'nofluff', raw_id, concat(job_modes, ' ', job_modes_2) AS text, text FROM raw_offers_nofluff
    UNION ALL SELECT 'joinit', raw_id, job_mode, job_mode FROM raw_offers_joinit
    UNION ALL SELECT 'protocol', raw_id, offer_modes, unnest(split(lower(offer_modes), '•')) FROM raw_offers_protocol
)
SELECT DISTINCT portal, raw_id, coalesce(
    (SELECT min_by(label, place) FROM rules WHERE board = portal AND regexp_matches(lower(part), words)),
    if(portal IN ('pracuj', 'nofluff'), 'Office', trim(part, ' '))) AS mode_name
FROM parts
WHERE trim(whole, ' ') != ''

-- Raw rows with the names of their missing mandatory fields.
WITH mandatory(portal, raw_id, fields) AS (
    SELECT 'pracuj', raw_id, MAP {'title': title, 'employer': employer} FROM raw_offers_pracuj
    UNION ALL
    SELECT 'nofluff', raw_id, MAP {'job_title': job_title, 'employer': employer,
        'specialization': if([upper(coalesce(x, '?')) FOR x IN specialization] NOT IN ([], [''], ['N/A']), '?', ''),
        'job_level': job_level}
    FROM raw_offers_nofluff
    UNION ALL
    SELECT 'joinit', raw_id, MAP {'title': translate(title, 'na', '??'), 'employer': employer,
        'specialization': specialization}
    FROM raw_offers_joinit
    UNION ALL
    SELECT 'protocol', raw_id, MAP {'offer_title': offer_title, 'offer_company': offer_company,
        'offer_level': offer_level, 'offer_modes': offer_modes, 'offer_location': offer_location}
    FROM raw_offers_protocol
)
SELECT portal, raw_id, offer_id, loaded_at::DATE AS load_date,
       array_to_string([field.key FOR field IN map_entries(fields)
                        IF regexp_full_match(coalesce(field.value, ''), '(?i) *|n/a')], ', ') AS missing_columns
FROM mandatory JOIN {{raw_rows}} USING (portal, raw_id)
WHERE missing_columns != ''

-- The admitted nofluff records as raw rows.
SELECT record_id, file_name, file_date, arrived_at AS loaded_at, offer_id, unnest(json_transform(doc, '{
    "url": "TEXT", "job_title": "TEXT", "job_level": "TEXT", "job_modes": "TEXT",
    "job_modes_2": "TEXT", "employer": "TEXT", "specialization": ["TEXT"],
    "employer_address": ["TEXT"], "salary_info": ["TEXT"], "technology_expected": ["TEXT"],
    "technology_optional": ["TEXT"], "requirements_expected": ["TEXT"],
    "requirements_optional": ["TEXT"], "responsibilities": ["TEXT"],
    "details_responsibilities": ["TEXT"], "office_benefits": ["TEXT"], "benefits": ["TEXT"]}'))
FROM {{judged_records}}
WHERE portal = 'nofluff' AND verdict = 'ADMITTED'

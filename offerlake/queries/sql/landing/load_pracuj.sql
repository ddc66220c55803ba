-- The admitted pracuj records as raw rows.
SELECT record_id, file_name, file_date, arrived_at AS loaded_at, offer_id, unnest(json_transform(doc, '{
    "url": "TEXT", "title": "TEXT", "employer": "TEXT", "employer_address": "TEXT",
    "job_workplace": "TEXT", "job_contract": "TEXT", "job_schedule": "TEXT",
    "employment_type": "TEXT", "job_modes": "TEXT", "specialization": "TEXT",
    "salary_info": ["TEXT"], "technology_expected": ["TEXT"], "technology_optional": ["TEXT"],
    "responsibilities": ["TEXT"], "requirements_expected": ["TEXT"],
    "requirements_optional": ["TEXT"], "offered": ["TEXT"], "benefits": ["TEXT"]}'))
FROM {{judged_records}}
WHERE portal = 'pracuj' AND verdict = 'ADMITTED'

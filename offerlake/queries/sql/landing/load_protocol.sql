-- The admitted protocol records as raw rows.
SELECT record_id, file_name, file_date, arrived_at AS loaded_at, offer_id, unnest(json_transform(doc, '{
    "url": "TEXT", "offer_title": "TEXT", "offer_company": "TEXT", "offer_level": "TEXT",
    "offer_modes": "TEXT", "offer_location": "TEXT",
    "salary_info": [{"salary": "TEXT", "contract_type": "TEXT"}], "tech_required": ["TEXT"],
    "tech_optional": ["TEXT"], "offer_responsibilities": ["TEXT"], "offer_requirements": ["TEXT"],
    "offer_nice_to_have": ["TEXT"], "offer_offered": ["TEXT"], "offer_benefits": ["TEXT"]}'))
FROM {{judged_records}}
WHERE portal = 'protocol' AND verdict = 'ADMITTED'

-- The admitted joinit records as raw rows.
SELECT record_id, file_name, file_date, arrived_at AS loaded_at, offer_id,
       unnest(json_transform(doc, '{"url": "TEXT", "title": "TEXT", "employer": "TEXT",
           "employer_url": "TEXT", "specialization": "TEXT"}')),
       doc ->> '$.location.city' AS location_city,
       doc ->> '$.location.region' AS location_region,
       doc ->> '$.location.street' AS location_street,
       doc ->> '$.location.postal_code' AS location_postal_code,
       doc ->> '$.location.country' AS location_country,
       unnest(json_transform(doc, '{"remote": "TEXT", "job_schedule": "TEXT", "job_contract": "TEXT",
           "seniority": "TEXT", "job_mode": "TEXT", "employment_type": "TEXT", "description": "TEXT"}')),
       try_cast(regexp_extract(doc ->> 'date_posted', '^[\d-]{10}([T ][\d:.]+)?') AS TIMESTAMP) AS date_posted,
       try_cast(regexp_extract(doc ->> 'valid_through', '^[\d-]{10}([T ][\d:.]+)?') AS TIMESTAMP) AS valid_through,
       json_transform(json_extract(doc, 'tech_stack'), '[{"name": "TEXT", "level": "TEXT"}]') AS tech_stack,
       json_transform(json_extract(doc, 'salary_list'), '["TEXT"]') AS salary
FROM {{judged_records}}
WHERE portal = 'joinit' AND verdict = 'ADMITTED'

-- The columns that all raw tables share, with the title and employer under common names.
SELECT 'pracuj' AS portal, raw_id, source_file_id, offer_id, loaded_at, url, title, employer
FROM raw_offers_pracuj
UNION ALL SELECT 'nofluff', raw_id, source_file_id, offer_id, loaded_at, url, job_title, employer
FROM raw_offers_nofluff
UNION ALL SELECT 'joinit', raw_id, source_file_id, offer_id, loaded_at, url, title, employer
FROM raw_offers_joinit
UNION ALL SELECT 'protocol', raw_id, source_file_id, offer_id, loaded_at, url, offer_title, offer_company
FROM raw_offers_protocol

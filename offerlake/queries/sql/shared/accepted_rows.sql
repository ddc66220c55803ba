-- The raw rows of accepted loads.
SELECT r.portal, raw_id, file_id AS bronze_file_id, file_date AS offer_date, offer_id AS source_offer_id,
       url, nullif(trim(title, ' '), '') AS title, nullif(trim(employer, ' '), '') AS company_name
FROM {{raw_rows}} r
JOIN audit_file_log a ON a.file_id = r.source_file_id AND a.portal = r.portal
WHERE status IN ('SUCCESS', 'PARTIAL') AND file_date IS NOT NULL

-- Stored offers outside the rerun loads, and those loads' raw rows.
SELECT portal, bronze_file_id, offer_date, source_offer_id, url, title, company_name, false AS rebuilt
FROM silver_offers o
WHERE NOT EXISTS (
    FROM audit_file_log a
    WHERE a.file_id = o.bronze_file_id AND a.file_date = o.offer_date AND a.file_date >= '2026-02-23'
      AND a.portal IN ('pracuj', 'protocol') AND a.status IN ('SUCCESS', 'PARTIAL'))
UNION ALL
SELECT * EXCLUDE (raw_id), true
FROM {{accepted_rows}}
WHERE portal IN ('pracuj', 'protocol') AND offer_date >= '2026-02-23'

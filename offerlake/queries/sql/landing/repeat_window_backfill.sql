-- Each waiting record's verdict.
SELECT record_id, portal, file_date, if(broken, NULL, offer_id) AS offer_id, verdict
FROM {{judged_records}}

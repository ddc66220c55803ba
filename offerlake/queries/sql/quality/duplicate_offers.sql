-- Ids with several rows on one load date.
SELECT portal, loaded_at::DATE AS load_date, offer_id, count(*) AS copies
FROM {{raw_rows}}
GROUP BY ALL
HAVING copies > 1

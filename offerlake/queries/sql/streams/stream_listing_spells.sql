-- Each id's sightings, cut wherever more than seven days pass.
WITH gaps AS (
    SELECT *, file_date - lag(file_date) OVER (PARTITION BY portal, offer_id ORDER BY file_date) AS gap
    FROM {{delivered_records}} WHERE offer_id != ''
)
SELECT portal, offer_id, min(file_date) AS first_seen, max(file_date) AS last_seen,
       (last_seen - first_seen + 1)::INT AS days_listed, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY portal, offer_id ORDER BY file_date) AS spell FROM gaps)
GROUP BY portal, offer_id, spell

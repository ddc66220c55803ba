-- Each id's newest sighting.
SELECT portal, offer_id, min(file_date) OVER offer AS first_seen, max(file_date) OVER offer AS last_seen,
       count(*) OVER offer AS sightings, record_id,
       doc ->> CASE portal WHEN 'nofluff' THEN 'job_title' WHEN 'protocol' THEN 'offer_title' ELSE 'title' END AS title,
       doc ->> if(portal = 'protocol', 'offer_company', 'employer') AS employer
FROM {{delivered_records}}
WHERE offer_id != ''
WINDOW offer AS (PARTITION BY portal, offer_id)
QUALIFY row_number() OVER (PARTITION BY portal, offer_id ORDER BY file_name DESC, record_id DESC) = 1

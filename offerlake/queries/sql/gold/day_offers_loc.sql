-- On-site offers per day, city and cell.
SELECT d_date_id, d_location_id, votes_spec_id AS d_spec_id, d_level_id, d_mode_id, d_contract_id,
       count(*) AS total_offers
FROM {{dated_offers}}
NATURAL JOIN {{primary_specialization}}
NATURAL JOIN {{location_members}}
NATURAL JOIN {{level_members}}
NATURAL JOIN {{mode_members}}
NATURAL JOIN {{contract_members}}
WHERE on_site
GROUP BY ALL

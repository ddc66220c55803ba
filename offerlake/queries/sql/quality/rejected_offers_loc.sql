-- Dated offers that lack a member of some dimension, the location included.
SELECT offer_id, offer_date, portal, source_offer_id, url, title, company_name,
       offer_id NOT IN (SELECT offer_id FROM {{primary_specialization}})
           AND portal != 'protocol' AND (portal != 'pracuj' OR coalesce(len(specs), 0) > 0) AS missing_spec,
       offer_id NOT IN (SELECT offer_id FROM {{level_members}}) AS missing_level,
       offer_id NOT IN (SELECT offer_id FROM {{mode_members}}) AS missing_mode,
       offer_id NOT IN (SELECT offer_id FROM {{contract_members}})
           AND (portal != 'nofluff' OR offer_id IN (SELECT offer_id FROM silver_salaries))
           AND (portal != 'joinit' OR coalesce(len(contracts), 0) > 0) AS missing_contract,
       offer_id NOT IN (SELECT offer_id FROM {{location_members}}) AS missing_location
FROM {{dated_offers}}
WHERE missing_spec OR missing_level OR missing_mode OR missing_contract OR missing_location

-- Distinct offers per combination of values.
SELECT offer_month, level_name, mode_name, contract_name, count(DISTINCT offer_id) AS offers
FROM (SELECT offer_id, unnest([strftime(offer_date, '%Y-%m'), 'ALL']) AS offer_month FROM {{dated_offers}})
NATURAL JOIN (SELECT offer_id, unnest(list_append(levels, 'ALL')) AS level_name FROM silver_offers)
NATURAL JOIN (SELECT offer_id, unnest(list_append(modes, 'ALL')) AS mode_name FROM silver_offers)
NATURAL JOIN (SELECT offer_id, unnest(list_append(contracts, 'ALL')) AS contract_name FROM silver_offers)
WHERE level_name || mode_name || contract_name IS NOT NULL
GROUP BY ALL

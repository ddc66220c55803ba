-- Monthly demand without and with the late offers.
WITH offers AS (
    SELECT *, created_at::DATE > offer_date AS late, bool_or(late) OVER (PARTITION BY year, month) AS restated
    FROM {{dated_offers}}
)
SELECT year, month, priority_spec_id AS d_spec_id, d_level_id, d_mode_id, d_contract_id,
       count(*) FILTER (NOT late) AS offers_before, count(*) AS offers_after, restated
FROM offers
NATURAL JOIN {{primary_specialization}}
NATURAL JOIN {{level_members}}
NATURAL JOIN {{mode_members}}
NATURAL JOIN {{contract_members}}
GROUP BY ALL

-- Doubtful salaries; the limits are compared in whole ten-thousandths of the yearly sum.
WITH compared AS (
    SELECT *, ((yearly_min + yearly_max) * 10000)::HUGEINT::DOUBLE AS exact,
           median(exact) OVER (PARTITION BY year, month, contract_type) AS middle
    FROM {{priced_salaries}} JOIN {{dated_offers}} USING (offer_id)
)
SELECT salary_id, offer_id, pay, middle / 240000 AS peer_median,
       CASE WHEN salary_min <= 0 OR salary_max <= 0 THEN 'NOT_POSITIVE' WHEN salary_min > salary_max THEN 'REVERSED'
            WHEN exact * 5 < middle THEN 'LOW' WHEN exact > middle * 5 THEN 'HIGH' END AS reason
FROM compared
WHERE reason IS NOT NULL

-- Distinct offers per benefit and seven-day period.
SELECT first_day, first_day + 6 AS last_day, d_benefit_id, count(DISTINCT offer_id) AS offers
FROM (SELECT *, offer_date - unnest(range(7))::INT AS first_day FROM {{benefit_mentions}})
WHERE d_benefit_id IS NOT NULL
GROUP BY ALL

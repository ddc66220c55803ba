-- All the pays behind the quantile estimates.
SELECT contract_type, period_name, list(pay ORDER BY pay) AS pays
FROM {{offer_periods}} JOIN {{priced_salaries}} USING (offer_id)
WHERE contract_type IS NOT NULL
GROUP BY ALL
ORDER BY 1, 2

-- Failures per date, table and test.
SELECT offer_date, table_name, test_name, count(*) AS failures
FROM {{tested_values}} JOIN silver_offers USING (offer_id)
WHERE test_name IS NOT NULL AND offer_date IS NOT NULL
GROUP BY ALL

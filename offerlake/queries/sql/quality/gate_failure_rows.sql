-- Every failing value with its offer.
SELECT offer_date, offer_id, portal, source_offer_id, url, table_name, test_name,
       row_id::BIGINT AS row_id, value AS bad_value
FROM {{tested_values}} JOIN silver_offers USING (offer_id)
WHERE test_name IS NOT NULL AND offer_date IS NOT NULL

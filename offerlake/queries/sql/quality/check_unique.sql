-- Offers whose natural key repeats.
SELECT offer_id, portal, source_offer_id, offer_date,
       count(*) OVER (PARTITION BY portal, source_offer_id, offer_date) AS copies
FROM silver_offers
WHERE source_offer_id IS NOT NULL AND offer_date IS NOT NULL
QUALIFY copies > 1

-- Mentions per day and benefit.
SELECT strftime(offer_date, '%Y%m%d')::INT AS d_date_id, d_benefit_id, count(*) AS total_offers
FROM {{benefit_mentions}}
WHERE d_benefit_id IS NOT NULL
GROUP BY ALL

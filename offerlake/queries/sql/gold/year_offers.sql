-- The monthly counts summed by year.
SELECT * EXCLUDE (month, total_offers), sum(total_offers)::BIGINT AS total_offers
FROM {{month_offers}}
GROUP BY ALL

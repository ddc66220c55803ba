-- The monthly counts by city summed by year.
SELECT * EXCLUDE (month, total_offers), sum(total_offers)::BIGINT AS total_offers
FROM {{month_offers_loc}}
GROUP BY ALL

-- The daily counts summed by month.
SELECT d_date_id // 10000 AS year, d_date_id // 100 % 100 AS month, * EXCLUDE (d_date_id, total_offers),
       sum(total_offers)::BIGINT AS total_offers
FROM {{day_offers}}
GROUP BY ALL

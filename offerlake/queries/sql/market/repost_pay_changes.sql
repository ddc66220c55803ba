-- Each later appearance of an id beside the one before.
SELECT portal, source_offer_id, offer_date, row_number() OVER earlier::INT AS appearance,
       (offer_date - lag(offer_date) OVER earlier)::INT AS days_since,
       pay, lag(pay) OVER earlier AS previous_pay, pay / nullif(previous_pay, 0) AS pay_ratio
FROM (SELECT portal, source_offer_id, offer_date, max(pay) AS pay
      FROM {{dated_offers}} LEFT JOIN {{priced_salaries}} USING (offer_id)
      WHERE source_offer_id != '' GROUP BY ALL)
WINDOW earlier AS (PARTITION BY portal, source_offer_id ORDER BY offer_date)
QUALIFY appearance > 1

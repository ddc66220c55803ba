-- Medians over the offers that state both kinds of pay.
SELECT year, month, portal, count(*) AS offers, median(b2b) AS b2b_median, median(uop) AS uop_median,
       median(b2b / uop) AS ratio_median
FROM (SELECT offer_id, avg(pay) FILTER (contract_type = 'B2B') AS b2b, avg(pay) FILTER (contract_type = 'UoP') AS uop
      FROM {{priced_salaries}} WHERE pay > 0 GROUP BY 1)
JOIN {{dated_offers}} USING (offer_id)
WHERE b2b + uop IS NOT NULL
GROUP BY ALL

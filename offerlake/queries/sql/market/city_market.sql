-- Each city's monthly market.
SELECT year, month, d_location_id, count(DISTINCT offer_id) AS offers, count(DISTINCT employer) AS employers,
       count(DISTINCT offer_id) FILTER (pay IS NOT NULL) / count(DISTINCT offer_id) AS pay_share,
       median(pay) AS pay_median
FROM {{dated_offers}} NATURAL JOIN {{location_members}} LEFT JOIN {{priced_salaries}} USING (offer_id)
GROUP BY ALL

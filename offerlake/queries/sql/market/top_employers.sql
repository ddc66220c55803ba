-- The twenty leading employers per month and portal.
SELECT year, month, portal, employer,
       row_number() OVER (PARTITION BY year, month, portal ORDER BY count(*) DESC, employer)::INT AS employer_rank,
       count(*) AS offers, count(*) / sum(count(*)) OVER (PARTITION BY year, month, portal) AS share,
       avg((offer_id IN (SELECT offer_id FROM silver_salaries WHERE salary_min IS NOT NULL))::INT) AS pay_share
FROM {{dated_offers}}
WHERE employer IS NOT NULL
GROUP BY 1, 2, 3, 4
QUALIFY employer_rank <= 20

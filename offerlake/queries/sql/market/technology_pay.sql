-- Pay quartiles per technology and level.
SELECT d_technology_id, d_level_id, count(*) AS salary_rows, count(DISTINCT offer_id) AS offers,
       quantile_cont(pay, 0.25) AS pay_p25, median(pay) AS pay_median, quantile_cont(pay, 0.75) AS pay_p75
FROM {{priced_salaries}} NATURAL JOIN {{technology_members}} NATURAL JOIN {{level_members}}
GROUP BY ALL

-- The true numbers behind the employer estimates.
SELECT d_technology_id, period_name, count(*) AS offers, count(DISTINCT employer) AS employers
FROM {{offer_periods}} NATURAL JOIN {{technology_members}}
WHERE employer IS NOT NULL
GROUP BY ALL
ORDER BY ALL

-- Offers per two technologies, by brute force.
WITH had AS (
    SELECT *, count(*) OVER (PARTITION BY technology) AS n FROM {{technology_members}}
)
SELECT a.technology AS technology_a, b.technology AS technology_b, count(*) AS offers,
       a.n AS offers_a, b.n AS offers_b,
       count(*) * (SELECT count(DISTINCT offer_id) FROM had) / (a.n * b.n) AS lift
FROM had a JOIN had b ON a.offer_id = b.offer_id AND a.technology < b.technology
GROUP BY 1, 2, 4, 5

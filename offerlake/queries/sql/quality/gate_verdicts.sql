-- Each date's offers and failures.
SELECT *, coalesce((SELECT sum(failures) FROM {{quality_gate}} g WHERE g.offer_date = d.offer_date), 0)::BIGINT AS failures,
       offer_date NOT IN (SELECT offer_date FROM {{quality_gate}}) AS passed
FROM (SELECT offer_date, count(*) AS offers FROM {{dated_offers}} GROUP BY 1) d

-- Each date's offers, verdict and fact rows once the raw tables have been taken to Gold.
WITH built AS MATERIALIZED {{normalised_offers}}
FROM (
    WITH silver_offers AS (FROM built),
    silver_technologies AS (SELECT 0 AS mention_id, offer_id, unnest(technologies, max_depth := 2) FROM built),
    silver_salaries AS (
        SELECT 0 AS salary_id, * EXCLUDE (offer_date)
        FROM (SELECT offer_id, unnest(salaries, max_depth := 2) FROM built))
    FROM (SELECT offer_date, d_date_id, count(*) AS offers,
                 offer_date NOT IN (SELECT offer_date FROM {{quality_gate}}) AS gate_passed
          FROM {{dated_offers}} GROUP BY 1, 2)
    LEFT JOIN {{published_facts}} USING (d_date_id)
)

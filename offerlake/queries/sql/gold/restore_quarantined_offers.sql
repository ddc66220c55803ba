-- The facts of the offers without any failure, and of those that fail only by pay in euro or dollars.
WITH normalised AS MATERIALIZED {{normalised_offers}},
silver_technologies AS (SELECT 0 AS mention_id, offer_id, unnest(technologies, max_depth := 2) FROM normalised),
silver_salaries AS (
    SELECT 0 AS salary_id, * EXCLUDE (offer_date)
    FROM (SELECT offer_id, unnest(salaries, max_depth := 2) FROM normalised)),
failing AS MATERIALIZED (
    WITH silver_offers AS (FROM normalised)
    SELECT offer_id,
        bool_and(test_name = 'accepted_values_currency' AND value IN ('EUR', 'USD')) AS is_restored
    FROM {{tested_values}} WHERE test_name IS NOT NULL GROUP BY ALL),
judged AS MATERIALIZED (FROM normalised LEFT JOIN failing USING (offer_id))
SELECT 'REBUILT' AS stage, * FROM (
    WITH placed AS (SELECT *, is_restored IS NULL AS is_kept FROM judged) FROM {{kept_totals}})
UNION ALL
SELECT 'RESTORED', * FROM (
    WITH placed AS (SELECT *, is_restored IS NOT false AS is_kept FROM judged) FROM {{kept_totals}})

-- The control totals without the failing offers, beside those with them.
WITH failing AS MATERIALIZED (SELECT DISTINCT offer_id, offer_date FROM {{gate_failure_rows}}),
remaining AS MATERIALIZED (FROM silver_offers ANTI JOIN failing USING (offer_id)),
changes AS (
    SELECT strftime(offer_date, '%Y%m%d')::INT // divisor AS period_id,
           count(DISTINCT offer_date) AS dates, count(*) AS offers
    FROM failing, (VALUES (1), (100), (10000)) periods(divisor) GROUP BY 1
), earlier AS (SELECT fact_name, period_id, total AS earlier_total FROM {{build_gold}})
SELECT final.*, coalesce(earlier_total, 0) AS total_before,
       coalesce(dates, 0) AS released_dates, coalesce(offers, 0) AS quarantined_offers
FROM (WITH silver_offers AS (FROM remaining) FROM {{build_gold}}) final
LEFT JOIN earlier USING (fact_name, period_id) LEFT JOIN changes USING (period_id)

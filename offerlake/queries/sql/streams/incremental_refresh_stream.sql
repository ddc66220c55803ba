-- Monthly demand from the waiting files alone: earlier loads are left out of the audit log.
WITH no_loads AS (FROM audit_file_log LIMIT 0)
SELECT year(offer_date)::INT AS year, month(offer_date)::INT AS month,
       d_spec_id, d_level_id, d_mode_id, d_contract_id, sum(total_offers)::BIGINT AS total_offers
FROM (WITH audit_file_log AS (FROM no_loads) FROM {{refreshed_backlog}})
WHERE fact_name = 'day_offers'
GROUP BY 1, 2, 3, 4, 5, 6

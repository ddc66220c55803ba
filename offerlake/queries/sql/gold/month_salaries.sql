-- Medians of the daily medians.
SELECT d_date_id // 10000 AS year, d_date_id // 100 % 100 AS month,
       d_spec_id, d_level_id, d_mode_id, d_contract_id,
       round_even(median(COLUMNS('_median$')), 0)::BIGINT, sum(offer_count)::BIGINT AS offer_count
FROM {{day_salaries}}
GROUP BY ALL

-- Medians of the monthly medians.
SELECT year, d_spec_id, d_level_id, d_mode_id, d_contract_id,
       round_even(median(COLUMNS('_median$')), 0)::BIGINT, sum(offer_count)::BIGINT AS offer_count
FROM {{month_salaries}}
GROUP BY ALL

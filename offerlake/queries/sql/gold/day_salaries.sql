-- Median monthly bounds per day and cell, taken over whole ten-thousandths to keep ties exact.
SELECT d_date_id, votes_spec_id AS d_spec_id, d_level_id, d_mode_id, member_id AS d_contract_id,
       round_even(median((yearly_min * 10000)::HUGEINT::DOUBLE) / 120000, 0)::BIGINT AS salary_min_median,
       round_even(median((yearly_max * 10000)::HUGEINT::DOUBLE) / 120000, 0)::BIGINT AS salary_max_median,
       count(*) AS offer_count
FROM {{dated_offers}}
NATURAL JOIN {{primary_specialization}}
NATURAL JOIN {{level_members}}
NATURAL JOIN {{mode_members}}
JOIN {{priced_salaries}} USING (offer_id)
JOIN dim_members ON dim_name = 'contract' AND member_name = contract_type
GROUP BY ALL

-- Monthly bounds of the salaries with a known contract.
SELECT salary_id, offer_id, member_id AS d_contract_id,
       yearly_min::DOUBLE / 12 AS salary_min_monthly, yearly_max::DOUBLE / 12 AS salary_max_monthly
FROM {{priced_salaries}} JOIN dim_members ON dim_name = 'contract' AND member_name = contract_type

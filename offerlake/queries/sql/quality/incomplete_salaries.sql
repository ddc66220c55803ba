-- Salaries with a gap or an unknown contract.
SELECT salary_id, offer_id, offer_date, url, contract_type, salary_min, salary_max, currency, period, salary_type
FROM silver_salaries JOIN silver_offers USING (offer_id)
WHERE (salary_min + salary_max IS NOT NULL AND currency || period || salary_type IS NOT NULL
       AND contract_type IN (SELECT member_name FROM dim_members WHERE dim_name = 'contract')) IS NOT TRUE

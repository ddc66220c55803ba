-- Offers that have a date, with its parts and their employer.
SELECT *, strftime(offer_date, '%Y%m%d')::INT AS d_date_id,
       year(offer_date)::INT AS year, month(offer_date)::INT AS month,
       nullif(nullif(lower(trim(company_name, ' ')), ''), 'n/a') AS employer
FROM silver_offers
WHERE offer_date IS NOT NULL

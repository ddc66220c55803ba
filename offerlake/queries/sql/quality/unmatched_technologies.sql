-- Uncovered technology names, ranked per day.
SELECT offer_date, technology_name, count(*) AS cnt,
       row_number() OVER (PARTITION BY offer_date ORDER BY count(*) DESC, technology_name)::INT AS day_rank
FROM silver_technologies JOIN {{dated_offers}} USING (offer_id)
WHERE technology_name IS NOT NULL AND NOT EXISTS (
    FROM {{patterns}} WHERE dim_name = 'technology' AND lower(technology_name) LIKE usable ESCAPE '\')
GROUP BY 1, 2

-- Uncovered benefit wordings, ranked per day.
SELECT offer_date, benefit_name, count(*) AS cnt,
       row_number() OVER (PARTITION BY offer_date ORDER BY count(*) DESC, benefit_name)::INT AS day_rank
FROM {{benefit_mentions}}
WHERE d_benefit_id IS NULL AND benefit_name IS NOT NULL
GROUP BY 1, 2

-- Each date's offers, verdict and fact totals, from the rows of refreshed_dates in `built`.
SELECT offer_date, offers, gate_passed,
       sum(if(fact_name = 'day_offers', total_offers, 0))::BIGINT AS offer_total,
       sum(if(fact_name = 'day_offers_loc', total_offers, 0))::BIGINT AS location_total,
       sum(if(fact_name = 'day_technologies', total_offers, 0))::BIGINT AS technology_total,
       sum(if(fact_name = 'day_benefits', total_offers, 0))::BIGINT AS benefit_total,
       sum(if(fact_name = 'day_salaries', offer_count, 0))::BIGINT AS salary_total
FROM built
GROUP BY ALL

-- Control totals per fact and period.
SELECT fact_name, coalesce(d_date_id, year * 100 + month, year) AS period_id, count(*) AS fact_rows,
       sum(coalesce(total_offers, offer_count))::BIGINT AS total,
       sum(salary_min_median)::BIGINT AS min_median_sum, sum(salary_max_median)::BIGINT AS max_median_sum
FROM {{published_facts}}
GROUP BY ALL

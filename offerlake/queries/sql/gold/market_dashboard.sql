-- Both monthly facts per cell, each joined to the same cell a month earlier.
WITH cells AS MATERIALIZED (
    SELECT *, make_date(year, month, 1) AS first_day, coalesce(total_offers, 0) AS demand,
           salary_min_median + salary_max_median AS pay
    FROM {{month_offers}} NATURAL FULL JOIN {{month_salaries}}
), earlier AS (
    SELECT (first_day + INTERVAL 1 MONTH)::DATE AS first_day, d_spec_id, d_level_id, d_mode_id, d_contract_id,
           nullif(demand, 0) AS earlier_demand, nullif(pay, 0) AS earlier_pay
    FROM cells
), names AS (SELECT map(list(member_id), list(member_name)) AS name FROM dim_members)
SELECT year, month, d_spec_id, d_level_id, d_mode_id, d_contract_id,
       (SELECT month_name FROM {{date_dimension}} WHERE date_actual = first_day) AS month_name,
       name[d_spec_id] AS spec_name, name[d_level_id] AS level_name,
       name[d_mode_id] AS mode_name, name[d_contract_id] AS contract_name,
       demand AS total_offers, salary_min_median, salary_max_median, coalesce(offer_count, 0) AS salary_rows,
       demand / earlier_demand AS offers_ratio, pay / earlier_pay AS pay_ratio
FROM cells NATURAL LEFT JOIN earlier, names

-- Comparable salaries with exact yearly bounds and their monthly midpoint.
SELECT *, MAP {'MONTHLY': 12, 'ANNUALLY': 1, 'DAILY': 240, 'HOURLY': 1920}[period] AS per_year,
       salary_min * per_year AS yearly_min, salary_max * per_year AS yearly_max,
       (yearly_min + yearly_max)::DOUBLE / 24 AS pay
FROM silver_salaries
WHERE currency = 'PLN' AND pay IS NOT NULL

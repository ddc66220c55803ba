-- Each day, portal and mode joined with the offers of its last seven days.
WITH grid AS (
    SELECT report_date::DATE AS report_date, portal, unnest(['Remote', 'Hybrid', 'Office', 'Mobile']) AS mode_name
    FROM (SELECT portal, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS report_date
          FROM (SELECT DISTINCT portal, min(offer_date) OVER () AS first_day, max(offer_date) OVER () AS last_day
                FROM {{dated_offers}}))
)
SELECT report_date, portal, mode_name,
       count(*) FILTER (list_contains(modes, mode_name) AND offer_date = report_date) AS offers,
       count(*) FILTER (list_contains(modes, mode_name)) AS offers_7d,
       offers_7d / nullif(count(offer_date), 0) AS share_7d
FROM grid
LEFT JOIN (SELECT portal, modes, offer_date, offer_date + unnest(range(7))::INT AS report_date FROM silver_offers)
USING (portal, report_date)
GROUP BY 1, 2, 3

-- Each date's kept and other offers in `placed`, and the fact totals of the kept ones.
WITH silver_offers AS (FROM placed WHERE is_kept)
SELECT offer_date, offers, quarantined_offers, coalesce(COLUMNS('.*_total'), 0)::BIGINT AS "\0"
FROM (SELECT offer_date, strftime(offer_date, '%Y%m%d')::INT AS d_date_id,
          count(*) FILTER (is_kept) AS offers, count(*) FILTER (NOT is_kept) AS quarantined_offers
      FROM placed GROUP BY ALL)
NATURAL LEFT JOIN (SELECT d_date_id, sum(total_offers) AS offer_total FROM {{day_offers}} GROUP BY 1)
NATURAL LEFT JOIN (SELECT d_date_id, sum(total_offers) AS location_total FROM {{day_offers_loc}} GROUP BY 1)
NATURAL LEFT JOIN (SELECT d_date_id, sum(total_offers) AS technology_total FROM {{day_technologies}} GROUP BY 1)
NATURAL LEFT JOIN (SELECT d_date_id, sum(total_offers) AS benefit_total FROM {{day_benefits}} GROUP BY 1)
NATURAL LEFT JOIN (SELECT d_date_id, sum(offer_count) AS salary_total FROM {{day_salaries}} GROUP BY 1)

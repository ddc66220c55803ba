-- The ten leading technologies per month and specialisation.
WITH specialised AS (
    SELECT offer_id, year, month, year * 12 + month AS month_no, votes_spec_id AS d_spec_id
    FROM {{dated_offers}} NATURAL JOIN {{primary_specialization}}
), totals AS (
    SELECT month_no, d_spec_id, count(*) AS total FROM specialised GROUP BY ALL
), counts AS (
    SELECT year, month, month_no, d_spec_id, d_technology_id, count(*) AS offers
    FROM specialised NATURAL JOIN {{technology_members}} GROUP BY ALL
)
SELECT c.year, c.month, c.d_spec_id, c.d_technology_id,
       row_number() OVER (PARTITION BY c.month_no, c.d_spec_id ORDER BY c.offers DESC, c.d_technology_id)::INT AS tech_rank,
       c.offers, c.offers / t.total AS share, coalesce(pc.offers, 0) / pt.total AS previous_share
FROM counts c
JOIN totals t ON t.month_no = c.month_no AND t.d_spec_id = c.d_spec_id
LEFT JOIN totals pt ON pt.month_no = c.month_no - 1 AND pt.d_spec_id = c.d_spec_id
LEFT JOIN counts pc
  ON pc.month_no = c.month_no - 1 AND pc.d_spec_id = c.d_spec_id AND pc.d_technology_id = c.d_technology_id
QUALIFY tech_rank <= 10

-- One row per benefit of a dated offer and member that it matches, or with a null member.
WITH mentions AS (
    SELECT offer_id, offer_date, unnest(benefits) AS benefit_name FROM silver_offers WHERE offer_date IS NOT NULL
)
FROM mentions
LEFT JOIN (SELECT DISTINCT benefit_name, member_id AS d_benefit_id
           FROM (SELECT DISTINCT benefit_name FROM mentions)
           JOIN {{patterns}} ON dim_name = 'benefit' AND lower(benefit_name) LIKE usable ESCAPE '\')
USING (benefit_name)

-- Mentions per day, technology, requirement type and specialisation.
SELECT d_date_id, d_technology_id, member_id AS d_req_type_id, votes_spec_id AS d_spec_id,
       count(*) AS total_offers
FROM {{dated_offers}}
NATURAL JOIN {{primary_specialization}}
NATURAL JOIN {{technology_mentions}}
JOIN dim_members ON dim_name = 'requirement_type'
 AND member_name = MAP {1: 'wymagane', 2: 'opcjonalne'}[requirement_type_id]
GROUP BY ALL

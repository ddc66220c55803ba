-- One row per mention and technology member that it matches.
SELECT offer_id, requirement_type_id, d_technology_id, technology
FROM silver_technologies
JOIN (SELECT DISTINCT technology_name, member_id AS d_technology_id, member_name AS technology
      FROM (SELECT DISTINCT technology_name FROM silver_technologies)
      JOIN {{patterns}} ON dim_name = 'technology' AND lower(technology_name) LIKE usable ESCAPE '\')
USING (technology_name)

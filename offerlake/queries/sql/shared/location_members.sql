-- Each offer's distinct location members.
SELECT DISTINCT offer_id, member_id AS d_location_id
FROM (SELECT offer_id, translate(lower(trim(unnest(locations).city, ' ')), 'ąćęłńóśźż', 'acelnoszz') AS city
      FROM silver_offers)
JOIN {{patterns}} ON dim_name = 'location' AND city LIKE usable ESCAPE '\'

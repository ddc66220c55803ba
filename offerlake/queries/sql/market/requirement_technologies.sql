-- Every technology name is tried at every place of every requirement text.
WITH texts AS (
    SELECT offer_id, offer_date, ' ' || lower(unnest(requirements).requirement_text) AS text,
           unnest(requirements).requirement_type_id AS need
    FROM silver_offers
), names AS (
    SELECT member_id AS d_technology_id, lower(member_name) AS name FROM dim_members
    WHERE dim_name = 'technology' AND member_name != ''
), places AS MATERIALIZED (
    SELECT *, unnest(range(2, length(text) + 1)) AS place
    FROM (SELECT DISTINCT text FROM texts) JOIN names ON contains(text, name)
), naming AS (
    SELECT DISTINCT text, d_technology_id FROM places
    WHERE substr(text, place, length(name)) = name
      AND NOT regexp_matches(text[place - 1] || text[place + length(name)], '[\pL0-9+#]')
)
SELECT offer_id, offer_date, d_technology_id, count(*) AS texts,
       count(*) FILTER (need = 1) > 0 AS is_required, count(technology) > 0 AS is_listed
FROM texts JOIN naming USING (text) LEFT JOIN {{technology_members}} USING (offer_id, d_technology_id)
GROUP BY 1, 2, 3

-- Every pattern tried on every spelling of its dimension.
WITH mentions(dim_name, spelling) AS (
    SELECT 'technology', technology_name FROM silver_technologies
    UNION ALL SELECT 'benefit', unnest(benefits) FROM silver_offers
    UNION ALL SELECT 'location', unnest(locations).city FROM silver_offers
), spellings AS (
    SELECT *, count(*) AS n,
           if(dim_name = 'location', translate(lower(trim(spelling, ' ')), 'ąćęłńóśźż', 'acelnoszz'),
              lower(spelling)) AS text
    FROM mentions GROUP BY ALL
), hits AS (
    SELECT p.*, n, count(DISTINCT member_id) OVER (PARTITION BY p.dim_name, spelling) AS members
    FROM {{patterns}} p LEFT JOIN spellings s ON s.dim_name = p.dim_name AND text LIKE usable ESCAPE '\'
)
SELECT member_id, pattern, dim_name, coalesce(sum(n), 0)::BIGINT AS mentions, count(n) AS spellings,
       coalesce(sum(n) FILTER (members > 1), 0)::BIGINT AS shared_mentions
FROM hits
GROUP BY ALL

-- Every unmatched name measured against every member of its dimension. Distances here count bytes,
-- so the characters of each pair are first replaced by one byte each.
WITH mentions(dim_name, name) AS (
    SELECT 'technology', technology_name FROM silver_technologies
    UNION ALL SELECT 'location', unnest(locations).city FROM silver_offers
    UNION ALL SELECT 'spec', unnest(specs) FROM silver_offers
), names AS (
    SELECT *, count(*) AS mentions, translate(lower(trim(name, ' ')), 'ąćęłńóśźż', 'acelnoszz') AS plain
    FROM mentions WHERE name IS NOT NULL GROUP BY ALL
), unmatched AS MATERIALIZED (
    FROM names n
    WHERE NOT EXISTS (
            FROM {{patterns}} p WHERE p.dim_name = n.dim_name
            AND if(n.dim_name = 'location', plain, lower(name)) LIKE usable ESCAPE '\')
        AND NOT EXISTS (
            FROM dim_members m
            WHERE n.dim_name = 'spec' AND m.dim_name = 'spec' AND list_contains(spec_aliases, name))
), members AS (
    SELECT *, regexp_extract_all(
        translate(lower(trim(member_name, ' ')), 'ąćęłńóśźż', 'acelnoszz'), '(?s).') AS letters
    FROM dim_members
), nearest AS (
    SELECT dim_name, name, member_id, member_name, levenshtein(
        array_to_string([chr(1 + list_position(letters, x)) FOR x IN letters] || ['.'], ''),
        array_to_string([chr(1 + coalesce(list_position(letters, x), 0))
                         FOR x IN regexp_extract_all(plain, '(?s).')] || ['.'], '')) AS distance
    FROM unmatched JOIN members USING (dim_name)
    WHERE 4 * distance <= len(letters)
    QUALIFY row_number() OVER (PARTITION BY dim_name, name ORDER BY distance, member_id) = 1
)
SELECT dim_name, name, mentions, member_id AS suggested_id, member_name AS suggested_name,
    distance::INT AS distance
FROM unmatched LEFT JOIN nearest USING (dim_name, name)

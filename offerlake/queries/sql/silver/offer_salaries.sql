-- All portals' pay ranges of accepted rows.
WITH ranges AS (
    SELECT 'nofluff' AS portal, * FROM {{salaries_nofluff}}
    UNION ALL BY NAME SELECT 'pracuj' AS portal, 0 AS item_index, * FROM {{salaries_pracuj}}
    UNION ALL BY NAME SELECT 'joinit' AS portal, * FROM {{salaries_joinit}}
    UNION ALL BY NAME SELECT 'protocol' AS portal, * FROM {{salaries_protocol}}
)
SELECT portal, raw_id, item_index, bronze_file_id, offer_date, source_offer_id,
       ranges.* EXCLUDE (portal, raw_id, item_index)
FROM ranges JOIN {{accepted_rows}} USING (portal, raw_id)

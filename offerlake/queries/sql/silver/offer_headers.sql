-- Accepted rows of known portals with cleaned titles.
SELECT portal, raw_id, concat_ws(':', portal, bronze_file_id, raw_id) AS offer_key, member_id AS portal_id,
       bronze_file_id, offer_date, source_offer_id, url,
       CASE WHEN title IS NULL THEN NULL
            WHEN portal = 'joinit' THEN coalesce(array_to_string([
                c FOR c IN regexp_extract_all(replace(title, '&amp;', '&'), '(?s).')
                IF unicode(c) < 128 OR unicode(c) BETWEEN 192 AND 591], ''), '')
            WHEN portal = 'nofluff' THEN ltrim(rtrim(
                regexp_replace(title, '[[:space:]()]*100%[[:space:]]*remote[[:space:]()]*', '', 'gi'),
                E' \t\n\f\r-|/\\' || chr(11)), ' ')
            ELSE title END AS title,
       company_name
FROM {{accepted_rows}}
JOIN dim_members ON dim_name = 'portal' AND member_name = portal

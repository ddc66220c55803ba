-- Records of well-named files with their portal, date and id; doc is null unless it is an object.
SELECT *, coalesce(doc ->> if(portal = 'pracuj', 'ID', 'id'), '') AS offer_id
FROM (
    SELECT record_id, file_name, split_part(file_name, '_', 1) AS portal,
           try_strptime(split_part(file_name, '_', 2), '%Y%m%d')::DATE AS file_date,
           if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS doc
    FROM landing_records
    WHERE regexp_full_match(file_name, '(pracuj|nofluff|joinit|protocol)_\d{8}_\d{6}\.json')
)
WHERE file_date IS NOT NULL

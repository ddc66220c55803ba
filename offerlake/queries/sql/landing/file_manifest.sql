-- Each landed file's name parts and size, and whether it is the one to load.
WITH named AS (
    SELECT file_name,
           if(regexp_matches(file_name, '^[a-z]+_'), split_part(file_name, '_', 1), file_name) AS portal,
           try_strptime(regexp_extract(file_name, '(\d{8})_\d{6}', 1), '%Y%m%d')::DATE AS file_date,
           file_date IS NOT NULL AND regexp_full_match(
               file_name, '(pracuj|nofluff|joinit|protocol)_\d{8}_\d{6}\.json') AS eligible
    FROM landing_files
)
SELECT file_name, portal, file_date,
       (SELECT count(*) FROM landing_records r WHERE r.file_name = named.file_name) AS records,
       eligible AND file_name = max(file_name) OVER (PARTITION BY eligible, portal, file_date) AS selected
FROM named

-- Records of the selected files with their verdicts, found by walking through each id's files.
WITH RECURSIVE records AS (
    SELECT r.*, arrived_at,
           bool_or(doc IS NULL) OVER (PARTITION BY file_name) AS broken,
           r.portal = 'joinit' AND (doc ->> 'date_posted') IS NULL AS undated
    FROM {{delivered_records}} r
    JOIN landing_files USING (file_name)
    WHERE file_name IN (SELECT file_name FROM {{file_manifest}} WHERE selected)
), visits AS (
    SELECT *, row_number() OVER (PARTITION BY portal, offer_id ORDER BY arrived_at, file_name) AS turn
    FROM (SELECT DISTINCT portal, offer_id, file_name, file_date, arrived_at
          FROM records WHERE NOT broken AND NOT undated) v
    WHERE NOT EXISTS (
        FROM {{raw_rows}} h
        WHERE h.portal = v.portal AND h.offer_id = v.offer_id
          AND abs(h.loaded_at::DATE - v.file_date) <= 30)
), walk AS (
    SELECT portal, offer_id, turn, file_name, true AS admitted, [arrived_at::DATE] AS stored_on
    FROM visits WHERE turn = 1
    UNION ALL
    SELECT portal, offer_id, turn, file_name, free,
           if(free, list_append(stored_on, arrived_at::DATE), stored_on)
    FROM (
        SELECT v.*, w.stored_on,
               len([d FOR d IN w.stored_on IF abs(d - v.file_date) <= 30]) = 0 AS free
        FROM walk w
        JOIN visits v ON v.portal = w.portal AND v.offer_id = w.offer_id AND v.turn = w.turn + 1)
)
SELECT records.*,
       CASE WHEN broken THEN 'ERROR' WHEN undated THEN 'UNDATED'
            WHEN admitted THEN 'ADMITTED' ELSE 'REPEAT' END AS verdict
FROM records LEFT JOIN walk USING (file_name, offer_id)

-- Records per portal, top-level key and JSON type.
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY portal) AS used FROM {{delivered_records}} WHERE doc IS NOT NULL
), keys AS (
    SELECT *, unnest(list_distinct(json_keys(doc))) AS json_key FROM objects
)
SELECT portal, json_key,
       CASE json_type(doc, '/' || replace(replace(json_key, '~', '~0'), '/', '~1'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type,
       count(*) AS records, count(*) / max(used) AS share,
       min(file_date) AS first_date, max(file_date) AS last_date
FROM keys
GROUP BY 1, 2, 3

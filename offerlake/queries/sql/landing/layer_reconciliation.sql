-- The n-th raw copy of an id pairs with its n-th Silver copy.
WITH bronze AS (
    SELECT portal, source_file_id AS file_id, offer_id AS id, true AS in_bronze,
           row_number() OVER (PARTITION BY portal, source_file_id, offer_id) AS copy
    FROM {{raw_rows}}
), silver AS (
    SELECT portal, bronze_file_id AS file_id, source_offer_id AS id, true AS in_silver,
           row_number() OVER (PARTITION BY portal, bronze_file_id, source_offer_id) AS copy
    FROM silver_offers
), paired AS (FROM bronze FULL JOIN silver USING (portal, file_id, id, copy))
SELECT portal, file_id, file_date, status, records_inserted,
       count(in_bronze) AS bronze_rows, count(in_silver) AS silver_rows,
       count(in_bronze) FILTER (in_silver IS NULL) AS bronze_only,
       count(in_silver) FILTER (in_bronze IS NULL) AS silver_only,
       CASE WHEN bronze_rows = 0 THEN if(silver_rows = 0, 'NO_ROWS', 'SILVER_ONLY')
            WHEN silver_rows = 0 THEN 'BRONZE_ONLY'
            ELSE if(bronze_only = 0 AND silver_only = 0, 'MATCHED', 'DIFFERENT') END AS state
FROM (FROM paired FULL JOIN audit_file_log USING (portal, file_id))
GROUP BY 1, 2, 3, 4, 5

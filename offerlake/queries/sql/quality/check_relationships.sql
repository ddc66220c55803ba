-- Rows that point to nothing.
SELECT 'technologies' AS table_name, 'relationships_offer_id' AS test_name, mention_id AS row_id
FROM silver_technologies ANTI JOIN silver_offers USING (offer_id)
UNION ALL SELECT 'salaries', 'relationships_offer_id', salary_id
FROM silver_salaries ANTI JOIN silver_offers USING (offer_id)
UNION ALL SELECT 'offers', 'relationships_bronze_file_id', offer_id
FROM silver_offers ANTI JOIN audit_file_log ON file_id = bronze_file_id
UNION ALL SELECT 'offers', 'relationships_portal', offer_id
FROM silver_offers ANTI JOIN dim_members ON dim_name = 'portal' AND member_name = portal

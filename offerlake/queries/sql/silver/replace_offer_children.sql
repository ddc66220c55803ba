-- Stored mentions of offers that were not read again, and fresh ones of those that were.
WITH incoming AS (
    SELECT o.offer_id, o.portal, r.raw_id
    FROM silver_offers o
    JOIN {{raw_rows}} r
      ON r.portal = o.portal AND r.source_file_id = o.bronze_file_id AND r.offer_id = o.source_offer_id
)
SELECT offer_id, technology_name, requirement_type_id, false AS replaced
FROM silver_technologies SEMI JOIN silver_offers USING (offer_id) ANTI JOIN incoming USING (offer_id)
UNION ALL
SELECT DISTINCT offer_id, technology_name, requirement_type_id, true
FROM incoming JOIN {{offer_technologies}} USING (portal, raw_id)

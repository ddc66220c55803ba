-- Labels that name no member.
WITH labels(offer_id, offer_date, label_kind, label) AS (
    SELECT offer_id, offer_date, 'level', unnest(levels) FROM silver_offers
    UNION ALL
    SELECT offer_id, offer_date, 'contract', unnest([x FOR x IN contracts IF x IS NOT NULL]) FROM silver_offers
    UNION ALL
    SELECT offer_id, offer_date, 'mode', unnest([x FOR x IN modes IF x NOT IN ('Remote', 'Hybrid', 'Office', 'Mobile')])
    FROM silver_offers
)
FROM labels ANTI JOIN dim_members ON dim_name = label_kind AND member_name = label

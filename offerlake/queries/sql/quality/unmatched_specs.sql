-- Each offer's names that are no alias.
SELECT offer_id, offer_date, string_agg(name, ', ' ORDER BY name) AS spec
FROM (SELECT offer_id, offer_date, unnest(specs) AS name FROM silver_offers)
ANTI JOIN (SELECT unnest(spec_aliases) AS name FROM dim_members WHERE dim_name = 'spec') USING (name)
WHERE name IS NOT NULL
GROUP BY ALL

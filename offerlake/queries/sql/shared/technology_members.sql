-- Each stored offer's distinct technology members.
SELECT DISTINCT offer_id, d_technology_id, technology
FROM {{technology_mentions}} SEMI JOIN silver_offers USING (offer_id)

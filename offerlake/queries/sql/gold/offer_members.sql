-- Each offer's distinct members of all seven matched dimensions.
WITH links(offer_id, member_id) AS (
    FROM {{level_members}}
    UNION FROM {{contract_members}}
    UNION FROM {{location_members}}
    UNION SELECT offer_id, d_mode_id FROM {{mode_members}}
    UNION SELECT offer_id, d_technology_id FROM {{technology_members}}
    UNION SELECT offer_id, member_id
    FROM silver_offers JOIN dim_members ON dim_name = 'spec' AND list_has_any(specs, spec_aliases)
    UNION SELECT offer_id, member_id
    FROM (SELECT offer_id, lower(unnest(benefits)) AS text FROM silver_offers)
    JOIN {{patterns}} ON dim_name = 'benefit' AND text LIKE usable ESCAPE '\'
)
SELECT offer_id, dim_name, member_id, member_name FROM links JOIN dim_members USING (member_id)

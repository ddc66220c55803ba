-- Each offer's distinct contract members.
SELECT offer_id, member_id AS d_contract_id
FROM silver_offers JOIN dim_members ON dim_name = 'contract' AND list_contains(contracts, member_name)

-- Each offer's distinct level members.
SELECT offer_id, member_id AS d_level_id
FROM silver_offers JOIN dim_members ON dim_name = 'level' AND list_contains(levels, member_name)

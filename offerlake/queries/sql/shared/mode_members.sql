-- Each offer's distinct work mode members.
SELECT offer_id, member_id AS d_mode_id, member_name IN ('Hybrydowo', 'Biuro') AS on_site
FROM silver_offers
JOIN dim_members ON dim_name = 'mode' AND list_contains(modes,
    MAP {'Zdalnie': 'Remote', 'Hybrydowo': 'Hybrid', 'Biuro': 'Office', 'W terenie': 'Mobile'}[member_name])

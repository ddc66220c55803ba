-- Dated offers that lack a member of some dimension other than the location.
SELECT * EXCLUDE (missing_location)
FROM {{rejected_offers_loc}}
WHERE missing_spec OR missing_level OR missing_mode OR missing_contract

-- Each normalised offer's number of attributes by kind.
SELECT portal, raw_id, bronze_file_id, offer_date, source_offer_id,
       coalesce(len(COLUMNS(['levels', 'modes', 'contracts', 'schedules', 'specs', 'locations',
           'technologies', 'benefits', 'requirements', 'responsibilities', 'salaries'])), 0) + 0
FROM {{normalised_offers}}

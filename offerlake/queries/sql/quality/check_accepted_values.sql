-- Values outside their lists.
SELECT table_name, test_name, row_id::BIGINT AS row_id, value AS bad_value
FROM {{tested_values}}
WHERE test_name ^@ 'accepted_values'

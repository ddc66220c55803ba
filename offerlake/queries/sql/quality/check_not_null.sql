-- Nulls in required places.
SELECT table_name, test_name, row_id::BIGINT AS row_id FROM {{tested_values}} WHERE test_name ^@ 'not_null'

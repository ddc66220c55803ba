-- Failed steps by kind.
SELECT step_id, run_id, step_name,
       if(step_name ^@ 'scrape_', 'SOURCE', if(step_name = 'test_silver', 'QUALITY_GATE', 'CRITICAL')) AS failure_kind,
       if(failure_kind = 'SOURCE', step_name[8:], NULL) AS portal, failure_kind != 'SOURCE' AS is_critical,
       start_time, end_time, error_details
FROM {{stream_step_ledger}}
WHERE status = 'ERROR'

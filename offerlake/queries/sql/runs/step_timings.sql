-- Steps numbered within their run and timed.
SELECT step_id, run_id, row_number() OVER (PARTITION BY run_id ORDER BY start_time, step_id)::INT AS step_no,
       step_name, status,
       strftime(timezone('Europe/Warsaw', timezone('UTC', start_time)), '%Y-%m-%d %H:%M:%S') AS start_local,
       strftime(timezone('Europe/Warsaw', timezone('UTC', end_time)), '%Y-%m-%d %H:%M:%S') AS end_local,
       s AS duration_seconds,
       if(s > 0, printf('%02d:%02d:%02d', s // 3600, s // 60 % 60, s % 60), 'N/A') AS duration_text
FROM (SELECT *, (epoch_us(end_time) - epoch_us(start_time) + 500000) // 1000000 AS s FROM {{stream_step_ledger}})

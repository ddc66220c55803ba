-- Each start with the first end that follows it.
SELECT s.event_id AS step_id, s.run_id, s.step_name, s.event_time AS start_time, e.event_time AS end_time,
       coalesce(e.event_type, 'PENDING') AS status, e.error_details
FROM (SELECT DISTINCT * FROM run_events WHERE event_type = 'START') s
ASOF LEFT JOIN (SELECT DISTINCT * FROM run_events WHERE event_type IN ('SUCCESS', 'ERROR', 'SKIPPED')) e
  ON e.run_id = s.run_id AND e.step_name = s.step_name
 AND [epoch_us(s.event_time), s.event_id] < [epoch_us(e.event_time), e.event_id]

-- Each run's outcome.
WITH spans AS (
    SELECT run_id, min(event_time) AS first_time, max(event_time) AS last_time FROM run_events GROUP BY 1
), steps AS (
    SELECT *, status = 'ERROR' AS failed, step_name ^@ 'scrape_' AS is_source FROM {{stream_step_ledger}}
)
SELECT run_id,
       CASE WHEN bool_or(failed AND NOT is_source) OR bool_and(failed) FILTER (is_source) THEN 'ERROR'
            WHEN bool_or(failed) THEN 'PARTIAL_SUCCESS' ELSE 'SUCCESS' END AS status,
       first_time AS start_time, last_time AS end_time,
       (epoch_us(last_time) - epoch_us(first_time) + 500000) // 1000000 AS duration_seconds,
       count(step_id) AS total_steps, count(*) FILTER (failed) AS failed_steps,
       count(*) FILTER (steps.status = 'PENDING') AS pending_steps,
       first(step_name ORDER BY steps.start_time, step_id) FILTER (failed) AS first_failed_step,
       first(error_details[:800] ORDER BY steps.start_time, step_id) FILTER (failed) AS error_excerpt
FROM spans LEFT JOIN steps USING (run_id)
GROUP BY run_id, first_time, last_time

-- Distinct recognised schedules.
SELECT DISTINCT portal, raw_id, schedule_name FROM {{schedule_parts}} WHERE schedule_name IS NOT NULL

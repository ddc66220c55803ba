-- Distinct unrecognised working-time texts.
SELECT DISTINCT portal, raw_id, part AS schedule_text FROM {{schedule_parts}} WHERE schedule_name IS NULL

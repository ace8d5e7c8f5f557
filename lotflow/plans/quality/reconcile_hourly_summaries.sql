WITH $events, $hourly, $stored_hourly
SELECT * EXCLUDE (stored_stage),
       CASE WHEN stored_value IS NULL THEN 'missing' WHEN fresh_value IS NULL THEN 'unsupported' ELSE 'differs' END AS verdict
FROM compared WHERE stored_value IS DISTINCT FROM fresh_value

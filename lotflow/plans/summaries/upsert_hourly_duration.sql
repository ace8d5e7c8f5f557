WITH $events, $hourly, $stored_hourly
SELECT coalesce(stored_stage, stage) AS stage, event_year, event_month, event_date, event_hour,
       coalesce(fresh_value, stored_value)::INTEGER AS avg_minutes
FROM compared WHERE summary = 'durations'

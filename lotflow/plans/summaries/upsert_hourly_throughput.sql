WITH $events, $hourly, $stored_hourly
SELECT coalesce(stored_stage, stage) AS stage, event_year, event_month, event_date, event_hour,
       coalesce(fresh_value, stored_value) AS total_items
FROM compared WHERE summary = 'throughput'

WITH $events, $hourly, $stored_hourly
SELECT * FROM hourly WHERE event_year = 2025 AND event_month = 1
UNION ALL
SELECT * EXCLUDE (stored_stage) FROM stored_hourly WHERE NOT (event_year = 2025 AND event_month = 1)

WITH $events, $hourly
SELECT 'CHECKOUT' AS stage, (sum(d.avg_minutes) // count(*))::INTEGER AS avg_minutes
FROM durations d WHERE d.stage = 'CHECKOUT' AND event_year = 2025 AND event_month = 4

WITH $events, $hourly
SELECT stage, event_year, event_month, count(*) AS active_hours, (sum(avg_minutes) // count(*))::INTEGER AS avg_minutes
FROM durations GROUP BY ALL

WITH $events, $hourly
SELECT * FROM durations

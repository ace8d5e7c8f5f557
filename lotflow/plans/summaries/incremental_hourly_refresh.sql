WITH $events, $hourly
SELECT * FROM throughput FULL JOIN durations USING (stage, event_year, event_month, event_date, event_hour)

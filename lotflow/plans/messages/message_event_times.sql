WITH $queue, $decoded
SELECT message_id, time_text, wall_ts, event_ts, event_year, event_month, event_date, event_hour
FROM decoded WHERE time_text IS NOT NULL

WITH $events
SELECT lot_id, bool_or(stage_position = 0 AND status = 0) AS has_start, bool_or(stage_position = 2 AND status = 1) AS has_end,
       count(*) AS events, last(stage ORDER BY event_ts, event_id) AS last_stage,
       last(status ORDER BY event_ts, event_id) AS last_status, max(event_ts) AS last_ts,
       date_diff('minute', max(event_ts), (SELECT max(received_at) FROM stage_events)) AS idle_minutes
FROM events GROUP BY lot_id HAVING NOT (has_start AND has_end)

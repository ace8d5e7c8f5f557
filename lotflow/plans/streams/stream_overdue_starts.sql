WITH $events, $hourly,
answers AS (SELECT event_id, min(finish_received_at) AS cleared_at FROM pairs GROUP BY event_id)
SELECT event_id, lot_id, stage, event_ts AS start_ts, received_at + INTERVAL 120 MINUTE AS due_at, cleared_at
FROM events LEFT JOIN answers USING (event_id)
WHERE status = 0 AND (cleared_at IS NULL OR cleared_at > due_at) AND due_at < (SELECT max(received_at) FROM events)

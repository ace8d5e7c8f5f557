WITH $events
SELECT event_id, lot_id, stage, event_ts, item_count, if(status = 0, 'no_finish', 'no_start') AS problem
FROM events e
WHERE status IN (0, 1) AND NOT EXISTS (
    SELECT 1 FROM events o
    WHERE o.lot_id = e.lot_id AND o.stage = e.stage AND o.status = 1 - e.status
      AND if(e.status = 0, o.event_ts > e.event_ts, o.event_ts < e.event_ts)
)

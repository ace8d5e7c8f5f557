WITH $events, $visits
SELECT event_id, lot_id, stage, operator_id, item_count, start_ts, finish_ts, visit_minutes,
       (SELECT count(*) FROM events r
        WHERE r.status = 2 AND r.lot_id = v.lot_id AND r.stage = v.stage
          AND r.event_ts > v.start_ts AND r.event_ts < v.finish_ts) AS restarts
FROM visits v

-- Each start with the earliest later finish of its lot and stage.
visits AS (
    SELECT s.*, s.event_ts AS start_ts, f.event_ts AS finish_ts,
           date_diff('minute', s.event_ts, f.event_ts) AS visit_minutes
    FROM (SELECT * FROM events WHERE status = 0) s
    ASOF JOIN (SELECT * FROM events WHERE status = 1) f
      ON s.lot_id = f.lot_id AND s.stage = f.stage AND s.event_ts < f.event_ts
)

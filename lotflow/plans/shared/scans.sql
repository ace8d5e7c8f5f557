-- Starts and finishes, each beside the one before it in its lot.
scans AS (
    SELECT *, lag(stage) OVER lot AS previous_stage, lag(status) OVER lot AS previous_status,
           lag(event_ts) OVER lot AS previous_ts, lag(item_count) OVER lot AS previous_count
    FROM events WHERE status IN (0, 1)
    WINDOW lot AS (PARTITION BY lot_id ORDER BY event_ts, status DESC, event_id)
)

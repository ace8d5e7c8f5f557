WITH $events
SELECT lot_id, stage AS last_stage, status AS last_status, operator_id AS last_operator_id,
       item_count AS last_item_count, event_ts AS last_ts, count(*) OVER lot AS events,
       bool_or(stage_position = 0 AND status = 0) OVER lot AND bool_or(stage_position = 2 AND status = 1) OVER lot AS completed
FROM events
WINDOW lot AS (PARTITION BY lot_id)
QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY event_ts DESC, event_id DESC) = 1

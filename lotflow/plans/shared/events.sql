-- The event table with lots and stages as they are compared.
events AS (
    SELECT * REPLACE (upper(rtrim(lot_id, ' ')) AS lot_id, upper(rtrim(stage, ' ')) AS stage) FROM stage_events
)

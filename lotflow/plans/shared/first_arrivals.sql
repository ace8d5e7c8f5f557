-- The first valid message of each id.
first_arrivals AS (
    SELECT message_id, event_id, origin, process, channel, stage, lot_id, status, operator_id, operator_name,
           item_count, stage_position, event_ts, event_date, event_hour, event_month, event_year, received_at
    FROM decoded WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY upper(rtrim(event_id, ' ')) ORDER BY repair, received_at, message_id) = 1
),
-- Those whose id the event table does not have yet.
appended AS (
    SELECT * FROM first_arrivals
    WHERE upper(rtrim(event_id, ' ')) NOT IN (SELECT upper(rtrim(event_id, ' ')) FROM stage_events)
)

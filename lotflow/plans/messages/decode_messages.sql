WITH $queue, $decoded
SELECT message_id, event_id, origin, process, channel, stage, lot_id, status, operator_id, operator_name,
       item_count, stage_position, event_ts, event_date, event_hour, event_month, event_year
FROM decoded WHERE fault IS NULL

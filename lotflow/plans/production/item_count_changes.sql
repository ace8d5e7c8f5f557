WITH $events, $scans
SELECT event_id, lot_id, stage, item_count, previous_stage, previous_count, item_count::BIGINT - previous_count AS item_change
FROM scans WHERE item_count <> previous_count

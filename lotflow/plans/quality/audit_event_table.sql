WITH $events,
flagged AS (
    SELECT event_id, unnest([
        if(status NOT IN (0, 1, 2), 'unknown_status', NULL),
        if(stage_position NOT IN (0, 1, 2), 'unknown_position', NULL),
        if(origin <> 0, 'unknown_origin', NULL),
        if(item_count <= 0, 'bad_item_count', NULL),
        if('' IN (lot_id, stage, rtrim(operator_id, ' ')), 'blank_key', NULL),
        if(event_date <> event_ts::DATE OR event_hour <> hour(event_ts) OR event_month <> month(event_ts)
           OR event_year <> year(event_ts), 'calendar_mismatch', NULL),
        if(event_ts > received_at + INTERVAL 1 SECOND, 'future_time', NULL),
        if(scan_no > 1, 'double_scan', NULL)
    ]) AS issue
    FROM (SELECT *, row_number() OVER (PARTITION BY lot_id, stage, status, event_ts ORDER BY received_at, event_id) AS scan_no
          FROM events)
)
SELECT * FROM flagged WHERE issue IS NOT NULL

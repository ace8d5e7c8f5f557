WITH $events, $scans, $route,
hours AS (SELECT stage, event_date + to_hours(event_hour) AS hour_ts FROM route_hours),
last_scans AS (
    SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY event_ts DESC, status, event_id DESC) = 1
),
waits AS (
    SELECT lot_id, stage, previous_count AS item_count, previous_ts, event_ts
    FROM scans WHERE status = 0 AND previous_status = 1
    UNION ALL
    SELECT lot_id, next_stage, item_count, event_ts,
           least((SELECT max(received_at) FROM events) + INTERVAL 1 MICROSECOND, event_ts + INTERVAL 7 DAY)
    FROM last_scans JOIN (SELECT stage, lead(stage) OVER (ORDER BY step_no) AS next_stage FROM route) USING (stage)
    WHERE status = 1 AND stage_position <> 2
)
SELECT h.stage, hour_ts, count(DISTINCT lot_id) AS waiting_lots, coalesce(sum(item_count), 0)::BIGINT AS waiting_items
FROM hours h LEFT JOIN waits w ON w.stage = h.stage AND previous_ts <= hour_ts AND hour_ts < event_ts
GROUP BY ALL

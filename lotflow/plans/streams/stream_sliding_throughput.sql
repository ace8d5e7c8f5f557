WITH $events,
placed AS (
    SELECT stage, item_count, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest(range(0, 60, 5))) AS window_start
    FROM events WHERE status = 1
)
SELECT stage, window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS finishes,
       sum(item_count)::BIGINT AS total_items
FROM placed GROUP BY stage, window_start

WITH $events, $hourly, $route,
items AS (SELECT stage, event_date, event_hour, sum(item_count) AS finished FROM events WHERE status = 1 GROUP BY ALL),
means AS (SELECT stage, event_date, event_hour, (sum(pair_minutes) // count(*))::INTEGER AS avg_minutes FROM pairs GROUP BY ALL)
SELECT stage, step_no, event_date, event_hour, coalesce(finished, 0)::BIGINT AS total_items, avg_minutes,
       (sum(coalesce(finished, 0)) OVER (PARTITION BY stage, event_date ORDER BY event_hour))::BIGINT AS items_today
FROM route_hours LEFT JOIN items USING (stage, event_date, event_hour) LEFT JOIN means USING (stage, event_date, event_hour)

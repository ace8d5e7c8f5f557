WITH $events, $visits, $route,
hours AS (SELECT stage, event_date + to_hours(event_hour) AS hour_ts FROM route_hours)
SELECT h.stage, hour_ts, count(event_id) AS open_visits, count(DISTINCT lot_id) AS open_lots,
       coalesce(sum(item_count), 0)::BIGINT AS open_items
FROM hours h LEFT JOIN visits v ON v.stage = h.stage AND start_ts <= hour_ts AND hour_ts < finish_ts
GROUP BY ALL

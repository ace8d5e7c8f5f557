WITH $events, $visits, $route,
hours AS (SELECT stage, event_date + to_hours(event_hour) AS hour_ts FROM route_hours),
open_work AS (
    SELECT h.stage, hour_ts, count(event_id) AS open_visits, count(DISTINCT lot_id) AS open_lots,
           coalesce(sum(item_count), 0)::BIGINT AS open_items
    FROM hours h LEFT JOIN visits v ON v.stage = h.stage AND start_ts <= hour_ts AND hour_ts < finish_ts
    GROUP BY ALL
),
lone_starts AS (SELECT * FROM events ANTI JOIN visits USING (event_id) WHERE status = 0),
unfinished AS (
    SELECT h.stage, hour_ts, count(event_id) AS unfinished_starts
    FROM hours h LEFT JOIN lone_starts s ON s.stage = h.stage AND event_ts <= hour_ts
    GROUP BY ALL
)
SELECT * FROM open_work JOIN unfinished USING (stage, hour_ts)

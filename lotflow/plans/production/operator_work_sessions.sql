WITH $events,
scans AS (SELECT * REPLACE (upper(rtrim(operator_id, ' ')) AS operator_id) FROM events),
beginnings AS (
    SELECT operator_id, event_ts AS session_start FROM scans
    QUALIFY coalesce(event_ts > lag(event_ts) OVER (PARTITION BY operator_id ORDER BY event_ts) + INTERVAL 120 MINUTE, true)
)
SELECT s.operator_id, session_start, max(event_ts) AS session_end, count(*) AS events, count(DISTINCT lot_id) AS lots,
       coalesce(sum(item_count) FILTER (status = 1), 0)::BIGINT AS finished_items
FROM scans s ASOF JOIN beginnings b ON s.operator_id = b.operator_id AND event_ts >= session_start GROUP BY ALL

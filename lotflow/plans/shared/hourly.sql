-- Every start with every later finish of its lot and stage, and the two hourly summaries.
pairs AS (
    SELECT s.*, f.event_ts AS finish_ts, f.received_at AS finish_received_at,
           date_diff('minute', s.event_ts, f.event_ts) AS pair_minutes
    FROM events s JOIN events f ON s.lot_id = f.lot_id AND s.stage = f.stage
    WHERE s.status = 0 AND f.status = 1 AND s.event_ts < f.event_ts
),
durations AS (
    SELECT stage, event_year, event_month, event_date, event_hour, (sum(pair_minutes) // count(*))::INTEGER AS avg_minutes
    FROM pairs GROUP BY ALL
),
throughput AS (
    SELECT stage, event_year, event_month, event_date, event_hour, sum(item_count)::BIGINT AS total_items
    FROM events WHERE status = 1 GROUP BY ALL
),
hourly AS (
    SELECT 'throughput' AS summary, * EXCLUDE (total_items), total_items AS amount FROM throughput
    UNION ALL
    SELECT 'durations', * FROM durations
)

WITH $events,
days AS (SELECT stage, event_date, sum(item_count)::BIGINT AS total_items FROM events WHERE status = 1 GROUP BY ALL)
SELECT d.stage, d.event_date, d.total_items,
       sum(o.total_items) FILTER (o.event_date >= d.event_date - 6) / 7 AS mean_7_days,
       (sum(o.total_items) FILTER (o.event_date >= date_trunc('month', d.event_date)))::BIGINT AS month_to_date,
       (d.total_items - coalesce(sum(o.total_items) FILTER (o.event_date = d.event_date - 7), 0))::BIGINT AS week_change
FROM days d JOIN days o ON o.stage = d.stage AND o.event_date <= d.event_date
GROUP BY d.stage, d.event_date, d.total_items

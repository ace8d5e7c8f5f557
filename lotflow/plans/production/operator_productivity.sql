WITH $events, $visits,
names AS (
    SELECT upper(rtrim(operator_id, ' ')) AS operator_id, last(operator_name ORDER BY event_ts, event_id) AS operator_name
    FROM events GROUP BY 1
)
SELECT n.operator_id, stage, event_year, event_month, n.operator_name, count(*) AS visits,
       sum(item_count)::BIGINT AS total_items, sum(visit_minutes)::BIGINT AS total_minutes,
       60 * sum(item_count) / nullif(sum(visit_minutes), 0) AS items_per_hour
FROM visits v JOIN names n ON upper(rtrim(v.operator_id, ' ')) = n.operator_id GROUP BY ALL

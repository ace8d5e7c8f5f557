WITH $typed_events,
events AS (
    SELECT * REPLACE (upper(rtrim(lot_id, ' ')) AS lot_id, upper(rtrim(stage, ' ')) AS stage), NULL AS received_at
    FROM typed_events
),
$hourly,
months AS (
    SELECT stage, event_year, event_month, count(*) AS events,
           coalesce(sum(item_count) FILTER (status = 1), 0)::BIGINT AS total_items
    FROM events GROUP BY ALL
),
means AS (SELECT stage, event_year, event_month, (sum(avg_minutes) // count(*))::INTEGER AS avg_minutes FROM durations GROUP BY ALL)
SELECT * FROM months LEFT JOIN means USING (stage, event_year, event_month)

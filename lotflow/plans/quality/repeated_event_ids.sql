WITH $queue, $decoded,
copies AS (
    SELECT upper(rtrim(event_id, ' ')) AS event_id, message_id, received_at,
           (origin, process, channel, stage, lot_id, status, operator_id, operator_name, item_count, stage_position,
            event_ts, event_date, event_hour, event_month, event_year) AS content
    FROM (SELECT * FROM decoded WHERE fault IS NULL UNION ALL BY NAME SELECT * FROM stage_events)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY message_id IS NOT NULL, received_at, message_id) AS place
    FROM copies
)
SELECT event_id, w.message_id IS NULL AS already_stored, count(*) AS repeats,
       count(*) FILTER (r.content <> w.content) AS conflicting_repeats,
       w.received_at AS first_received_at, max(r.received_at) AS last_received_at
FROM ranked w JOIN ranked r USING (event_id) WHERE w.place = 1 AND r.place > 1 GROUP BY ALL

WITH $queue, $decoded, $first_arrivals, $events, $cycles,
closed AS (
    SELECT lot_id FROM events SEMI JOIN cycles USING (lot_id)
    GROUP BY lot_id HAVING max(greatest(event_ts, received_at)) < TIMESTAMP '2025-03-01'
),
final_events AS (
    SELECT lot_id, item_count, received_at, false AS is_new FROM events
    UNION ALL
    SELECT upper(rtrim(lot_id, ' ')), item_count, received_at, true FROM appended
)
SELECT lot_id,
       CASE WHEN lot_id NOT IN (FROM closed) THEN 'live' WHEN bool_or(is_new) THEN 'restored' ELSE 'archived' END
           AS lot_state,
       count(*) AS events, sum(item_count)::BIGINT AS item_sum, max(received_at) AS last_received_at
FROM final_events GROUP BY lot_id

WITH $queue, $decoded, $first_arrivals,
counts AS (
    SELECT date_trunc('hour', d.received_at) AS received_hour,
           coalesce(fault, if(f.message_id IS NULL, 'duplicate_id', 'accepted')) AS outcome, count(*) AS messages
    FROM decoded d LEFT JOIN first_arrivals f ON d.message_id = f.message_id GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY received_hour) AS hour_share FROM counts

-- Rebuilds every summary as of each month, and compares each row with the month before.
WITH $events, $frozen_cycles, $hourly,
batches AS (SELECT date_trunc('month', received_at)::DATE AS batch_month, count(*) AS batch_events FROM events GROUP BY ALL),
states AS (
    SELECT batch_month, 'cycles' AS summary, lot_id AS subject, NULL AS event_year, NULL AS event_month,
           NULL AS event_date, NULL AS event_hour, 0 AS amount
    FROM completions JOIN batches ON date_trunc('month', greatest(start_seen, end_seen)) <= batch_month
    UNION ALL
    SELECT batch_month, 'throughput', stage, event_year, event_month, event_date, event_hour, sum(item_count)
    FROM events JOIN batches ON date_trunc('month', received_at) <= batch_month WHERE status = 1 GROUP BY ALL
    UNION ALL
    SELECT batch_month, 'durations', stage, event_year, event_month, event_date, event_hour, sum(pair_minutes) // count(*)
    FROM pairs JOIN batches ON date_trunc('month', greatest(received_at, finish_received_at)) <= batch_month GROUP BY ALL
),
steps AS (
    SELECT *, lag(amount) OVER (
        PARTITION BY summary, subject, event_year, event_month, event_date, event_hour ORDER BY batch_month
    ) AS previous_amount
    FROM states
)
SELECT batch_month, summary, batch_events, count(amount) - count(previous_amount) AS inserted_rows,
       count(*) FILTER (amount <> previous_amount) AS changed_rows, count(amount) AS total_rows
FROM (SELECT *, unnest(['cycles', 'throughput', 'durations']) AS summary FROM batches)
LEFT JOIN steps USING (batch_month, summary)
GROUP BY ALL

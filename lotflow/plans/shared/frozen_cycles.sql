-- Each cycle from the events received by the end of the second in which its lot became complete.
completions AS (
    SELECT lot_id,
           min(received_at) FILTER (stage_position = 0 AND status = 0) AS start_seen,
           min(received_at) FILTER (stage_position = 2 AND status = 1) AS end_seen
    FROM events GROUP BY lot_id HAVING start_seen IS NOT NULL AND end_seen IS NOT NULL
),
frozen_cycles AS (
    SELECT lot_id,
           min(event_ts) FILTER (stage_position = 0 AND status = 0) AS cycle_start,
           max(event_ts) FILTER (stage_position = 2 AND status = 1) AS cycle_end,
           date_diff('minute', cycle_start, cycle_end)::INTEGER AS cycle_minutes,
           max(event_year) AS event_year, max(event_month) AS event_month,
           max(event_date) AS event_date, max(event_hour) AS event_hour
    FROM events JOIN completions USING (lot_id)
    WHERE date_trunc('second', received_at) <= greatest(start_seen, end_seen)
    GROUP BY lot_id
)

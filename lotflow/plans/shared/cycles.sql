cycles AS (
    SELECT lot_id, cycle_start, cycle_end, date_diff('minute', cycle_start, cycle_end)::INTEGER AS cycle_minutes,
           event_year, event_month, event_date, event_hour
    FROM (
        SELECT lot_id,
               min(event_ts) FILTER (stage_position = 0 AND status = 0) AS cycle_start,
               max(event_ts) FILTER (stage_position = 2 AND status = 1) AS cycle_end,
               max(event_year) AS event_year, max(event_month) AS event_month,
               max(event_date) AS event_date, max(event_hour) AS event_hour
        FROM events GROUP BY lot_id
    )
    WHERE cycle_start IS NOT NULL AND cycle_end IS NOT NULL
)

WITH $events, $cycles,
closings AS (
    SELECT * FROM events WHERE stage_position = 2 AND status = 1
    QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY event_ts DESC, event_id) = 1
)
SELECT origin, upper(rtrim(process, ' ')) AS process, upper(rtrim(channel, ' ')) AS channel,
       date_trunc('month', cycle_end)::DATE AS end_month, count(*) AS lots, sum(item_count)::BIGINT AS total_items,
       quantile_disc(cycle_minutes::BIGINT, 0.5) AS p50_minutes, quantile_disc(cycle_minutes::BIGINT, 0.9) AS p90_minutes
FROM cycles JOIN closings USING (lot_id) GROUP BY 1, 2, 3, 4

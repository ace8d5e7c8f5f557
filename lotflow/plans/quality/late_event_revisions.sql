WITH $events, $hourly,
figures AS (
    SELECT 'throughput' AS summary, stage, event_year, event_month, event_date, event_hour,
           (sum(item_count) FILTER (received_at <= event_ts + INTERVAL 1 HOUR))::BIGINT AS punctual_value,
           sum(item_count)::BIGINT AS final_value
    FROM events WHERE status = 1 GROUP BY ALL
    UNION ALL
    SELECT 'durations', stage, event_year, event_month, event_date, event_hour,
           (sum(pair_minutes) FILTER (punctual) // count(*) FILTER (punctual))::BIGINT, (sum(pair_minutes) // count(*))::BIGINT
    FROM (SELECT *, received_at <= event_ts + INTERVAL 1 HOUR AND finish_received_at <= finish_ts + INTERVAL 1 HOUR AS punctual
          FROM pairs)
    GROUP BY ALL
)
SELECT * FROM figures WHERE punctual_value IS DISTINCT FROM final_value

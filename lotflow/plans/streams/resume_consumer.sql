-- The events stored beforehand are all seen by one refresh, as if they had arrived together.
WITH $queue, $decoded, $first_arrivals,
events AS (
    SELECT * REPLACE (upper(rtrim(lot_id, ' ')) AS lot_id, upper(rtrim(stage, ' ')) AS stage)
    FROM (
        SELECT * REPLACE (TIMESTAMP '0001-01-01' AS received_at) FROM stage_events
        UNION ALL
        SELECT * EXCLUDE (message_id) FROM appended
    )
),
$frozen_cycles, $hourly, $stored_hourly,
final_rows AS (
    SELECT 'events' AS table_name, event_date AS row_date, item_count AS amount FROM events
    UNION ALL
    SELECT 'rejects', received_at::DATE, NULL FROM queue_messages ANTI JOIN appended USING (message_id)
    UNION ALL
    SELECT 'cycles', event_date, cycle_minutes FROM stored_cycles
    UNION ALL
    SELECT 'cycles', event_date, cycle_minutes FROM frozen_cycles
    WHERE lot_id NOT IN (SELECT upper(rtrim(lot_id, ' ')) FROM stored_cycles)
    UNION ALL
    SELECT summary, event_date, coalesce(fresh_value, stored_value) FROM compared
)
SELECT table_name, row_date, count(*) AS row_count, sum(amount)::BIGINT AS amount FROM final_rows GROUP BY ALL

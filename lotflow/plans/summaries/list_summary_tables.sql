SELECT 'cycles' AS summary, lot_id AS subject, event_year, event_month, event_date, event_hour,
       cycle_start, cycle_end, cycle_minutes::BIGINT AS amount
FROM stored_cycles
UNION ALL
SELECT 'throughput', stage, event_year, event_month, event_date, event_hour, NULL, NULL, total_items FROM stored_throughput
UNION ALL
SELECT 'durations', stage, event_year, event_month, event_date, event_hour, NULL, NULL, avg_minutes FROM stored_durations

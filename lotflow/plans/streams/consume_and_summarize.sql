WITH $queue, $decoded, $first_arrivals,
events AS (SELECT * REPLACE (upper(rtrim(lot_id, ' ')) AS lot_id, upper(rtrim(stage, ' ')) AS stage) FROM first_arrivals),
$frozen_cycles, $hourly
SELECT 'cycles' AS summary, lot_id AS subject, event_year, event_month, event_date, event_hour,
       cycle_start, cycle_end, cycle_minutes::BIGINT AS amount
FROM frozen_cycles
UNION ALL
SELECT summary, stage, event_year, event_month, event_date, event_hour, NULL, NULL, amount FROM hourly

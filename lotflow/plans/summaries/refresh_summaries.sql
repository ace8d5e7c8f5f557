WITH $events, $cycles, $hourly, $stored_hourly,
outcomes AS (
    SELECT 'cycles' AS summary, 'kept' AS outcome, cycle_minutes AS amount FROM stored_cycles
    UNION ALL
    SELECT 'cycles', 'inserted', cycle_minutes FROM cycles
    WHERE lot_id NOT IN (SELECT upper(rtrim(lot_id, ' ')) FROM stored_cycles)
    UNION ALL
    SELECT summary, CASE WHEN stored_value IS NULL THEN 'inserted' WHEN fresh_value IS NULL THEN 'kept' ELSE 'updated' END,
           coalesce(fresh_value, stored_value)
    FROM compared
)
SELECT summary, count(*) FILTER (outcome = 'inserted') AS inserted_rows, count(*) FILTER (outcome = 'updated') AS updated_rows,
       count(*) FILTER (outcome = 'kept') AS kept_rows, count(outcome) AS final_rows, coalesce(sum(amount), 0)::BIGINT AS amount
FROM (SELECT unnest(['cycles', 'throughput', 'durations']) AS summary) LEFT JOIN outcomes USING (summary)
GROUP BY summary

-- Lists the minutes that each visit covers within its cycle, and counts the distinct ones.
WITH $events, $cycles, $visits,
covered AS (
    SELECT lot_id, unnest(range(date_trunc('minute', greatest(start_ts, cycle_start)),
                                date_trunc('minute', least(finish_ts, cycle_end)), INTERVAL 1 MINUTE)) AS worked
    FROM visits JOIN cycles USING (lot_id)
)
SELECT lot_id, cycle_minutes::BIGINT AS cycle_minutes, count(DISTINCT worked) AS worked_minutes,
       cycle_minutes - worked_minutes AS waiting_minutes, worked_minutes / cycle_minutes AS efficiency
FROM cycles LEFT JOIN covered USING (lot_id) WHERE cycle_minutes > 0 GROUP BY lot_id, cycle_minutes

WITH $events,
marked AS (
    SELECT *, CASE WHEN stage_position = 0 AND status = 0 THEN 'opens' WHEN stage_position = 2 AND status = 1 THEN 'closes' END AS mark
    FROM events
),
linked AS (SELECT *, lag(mark IGNORE NULLS) OVER (PARTITION BY lot_id ORDER BY event_ts, event_id) AS previous_mark FROM marked),
runs AS (
    SELECT *, 1 + count(*) FILTER (mark = 'opens' AND previous_mark = 'closes')
                  OVER (PARTITION BY lot_id ORDER BY event_ts, event_id) AS run_no
    FROM linked
)
SELECT lot_id, run_no, count(*) AS events, min(event_ts) FILTER (mark = 'opens') AS run_start,
       max(event_ts) FILTER (mark = 'closes') AS run_end, date_diff('minute', run_start, run_end) AS run_minutes
FROM runs GROUP BY lot_id, run_no

WITH $events, $route,
finishes AS (
    SELECT lot_id, step_no, lag(step_no) OVER (PARTITION BY lot_id, step_no IS NULL ORDER BY event_ts, step_no) AS previous_step
    FROM events LEFT JOIN route USING (stage) WHERE status = 1
),
lots AS (
    SELECT lot_id, max(step_no) AS furthest_step, list(DISTINCT step_no) AS steps,
           count(*) FILTER (step_no IS NULL) AS off_route, count(*) FILTER (step_no < previous_step) AS backward_moves
    FROM finishes GROUP BY lot_id
)
SELECT lot_id, furthest_step, coalesce(list(stage ORDER BY step_no) FILTER (stage IS NOT NULL), []) AS skipped_stages,
       off_route, backward_moves, count(stage) + off_route + backward_moves = 0 AS conforms
FROM lots LEFT JOIN route ON step_no < furthest_step AND NOT list_contains(steps, step_no)
GROUP BY lot_id, furthest_step, off_route, backward_moves

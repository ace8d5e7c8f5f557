WITH $events, $route,
lots AS (
    SELECT date_trunc('week', min(event_ts))::DATE AS cohort_week, list(DISTINCT step_no) FILTER (status = 0) AS started,
           list(DISTINCT step_no) FILTER (status = 1) AS finished, max(step_no) FILTER (status IN (0, 1)) AS furthest
    FROM events LEFT JOIN route USING (stage) GROUP BY lot_id
)
SELECT cohort_week, stage, step_no, count(*) AS cohort_lots, count(*) FILTER (list_contains(started, step_no)) AS started_lots,
       count(*) FILTER (list_contains(finished, step_no)) AS finished_lots, count(*) FILTER (furthest = step_no) AS furthest_lots
FROM (SELECT *, unnest((SELECT list(step_no) FROM route)) AS step_no FROM lots) JOIN route USING (step_no)
GROUP BY cohort_week, stage, step_no

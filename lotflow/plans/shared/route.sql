route AS (SELECT upper(rtrim(stage, ' ')) AS stage, step_no FROM route_steps),
route_hours AS (
    SELECT *, unnest(range(24))::INTEGER AS event_hour
    FROM (SELECT *, unnest((SELECT list(DISTINCT event_date) FROM stage_events)) AS event_date FROM route)
)

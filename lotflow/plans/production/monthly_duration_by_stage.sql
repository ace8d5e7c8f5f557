WITH $events, $hourly,
grid AS (
    SELECT stage, unnest((SELECT list(DISTINCT {'event_year': event_year, 'event_month': event_month}) FROM events), recursive := true)
    FROM (SELECT DISTINCT stage FROM events)
),
of_hours AS (
    SELECT stage, event_year, event_month, count(*) AS hour_count, (sum(avg_minutes) // count(*))::INTEGER AS avg_minutes
    FROM durations GROUP BY ALL
),
of_pairs AS (
    SELECT stage, event_year, event_month, count(*) AS pair_count, avg(pair_minutes) AS weighted_minutes FROM pairs GROUP BY ALL
)
SELECT stage, event_year, event_month, coalesce(hour_count, 0) AS active_hours, coalesce(pair_count, 0) AS pairs,
       avg_minutes, weighted_minutes
FROM grid LEFT JOIN of_hours USING (stage, event_year, event_month) LEFT JOIN of_pairs USING (stage, event_year, event_month)

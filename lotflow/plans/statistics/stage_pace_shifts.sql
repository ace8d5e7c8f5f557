WITH $events, $visits,
series AS (SELECT stage, event_date, quantile_disc(visit_minutes, 0.5) AS usual FROM visits GROUP BY ALL),
splits AS (
    SELECT s.stage, s.event_date AS shift_date,
           count(*) FILTER (o.event_date < s.event_date) AS days_before, count(*) FILTER (o.event_date >= s.event_date) AS days_after,
           sum(o.usual) FILTER (o.event_date < s.event_date) AS sum_before,
           sum(o.usual) FILTER (o.event_date >= s.event_date) AS sum_after
    FROM series s JOIN series o USING (stage) GROUP BY s.stage, s.event_date
)
SELECT stage, shift_date, days_before, days_after, sum_before / days_before AS mean_before, sum_after / days_after AS mean_after
FROM splits WHERE days_before >= 7 AND days_after >= 7
-- The squared deviations are least where the squares explained by the two means are greatest.
QUALIFY row_number() OVER (
    PARTITION BY stage
    ORDER BY (sum_before * sum_before * days_after + sum_after * sum_after * days_before) / (days_before * days_after) DESC, shift_date
) = 1

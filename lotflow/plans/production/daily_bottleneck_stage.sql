WITH $events, $visits,
stages AS (SELECT event_date, stage, count(*) AS visits, sum(visit_minutes)::BIGINT AS total_minutes FROM visits GROUP BY ALL)
SELECT *, total_minutes / nullif(sum(total_minutes) OVER (PARTITION BY event_date), 0) AS time_share
FROM stages QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY total_minutes DESC, stage) = 1

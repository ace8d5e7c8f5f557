WITH named AS (
    SELECT upper(rtrim(operator_id, ' ')) AS operator_id, operator_name, event_ts,
           row_number() OVER (PARTITION BY upper(rtrim(operator_id, ' ')) ORDER BY event_ts DESC, event_id DESC) AS age
    FROM stage_events
)
SELECT operator_id, operator_name, count(*) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       min(age) = 1 AS is_current
FROM named GROUP BY ALL

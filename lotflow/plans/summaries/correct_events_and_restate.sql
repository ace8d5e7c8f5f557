WITH $route,
names AS (SELECT ltrim(strip_accents(stage), ' ') AS bare, min(stage) AS name FROM route GROUP BY ALL HAVING count(*) = 1),
renamed AS (
    SELECT * REPLACE (upper(rtrim(lot_id, ' ')) AS lot_id, coalesce(name, upper(rtrim(stage, ' '))) AS stage)
    FROM stage_events LEFT JOIN names ON bare = trim(strip_accents(upper(stage)), ' ')
),
earlier AS (
    WITH $events, $cycles, $hourly
    SELECT * FROM hourly
    UNION ALL
    SELECT 'cycles', lot_id, event_year, event_month, event_date, event_hour, cycle_minutes FROM cycles
),
later AS (
    WITH events AS (
        SELECT * REPLACE (CASE stage WHEN 'PICKING' THEN 0 WHEN 'FATURAMENTO' THEN 2 ELSE 1 END AS stage_position)
        FROM renamed
        QUALIFY row_number() OVER (PARTITION BY lot_id, stage, status, event_ts ORDER BY received_at, event_id) = 1
    ),
    $cycles, $hourly
    SELECT * FROM hourly
    UNION ALL
    SELECT 'cycles', lot_id, event_year, event_month, event_date, event_hour, cycle_minutes FROM cycles
),
versions AS (SELECT *, 0 AS version FROM earlier UNION ALL SELECT *, 1 FROM later)
SELECT summary, stage AS subject, arg_max(event_year, version) AS event_year, arg_max(event_month, version) AS event_month,
       arg_max(event_date, version) AS event_date, arg_max(event_hour, version) AS event_hour,
       max(amount) FILTER (version = 0) AS old_amount, max(amount) FILTER (version = 1) AS new_amount
FROM versions v
GROUP BY summary, stage, CASE WHEN summary <> 'cycles' THEN (v.event_year, v.event_month, v.event_date, v.event_hour) END
HAVING old_amount IS DISTINCT FROM new_amount

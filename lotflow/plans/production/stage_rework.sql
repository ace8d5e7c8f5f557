WITH $events,
outcomes AS (
    SELECT stage, min(event_ts) FILTER (status = 1) AS first_finish,
           count(DISTINCT event_ts) FILTER (status = 1) > 1 AS reworked, count(*) FILTER (status = 2) AS restart_count
    FROM events GROUP BY lot_id, stage HAVING first_finish IS NOT NULL
)
SELECT stage, date_trunc('month', first_finish)::DATE AS finish_month, count(*) AS lots,
       count(*) FILTER (reworked) AS reworked_lots, count(*) FILTER (restart_count > 0) AS restarted_lots,
       sum(restart_count)::BIGINT AS restarts, count(*) FILTER (NOT reworked AND restart_count = 0) / count(*) AS first_pass_yield
FROM outcomes GROUP BY ALL

WITH $events, $cycles
SELECT cycle_end::DATE AS end_date, count(*) AS lots, count(*) - count(measured) AS negative_lots, avg(measured) AS mean_minutes,
       quantile_disc(measured, 0.5) AS p50_minutes, quantile_disc(measured, 0.9) AS p90_minutes, max(measured) AS max_minutes
FROM (SELECT *, if(cycle_minutes >= 0, cycle_minutes::BIGINT, NULL) AS measured FROM cycles) GROUP BY ALL

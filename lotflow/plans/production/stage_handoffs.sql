WITH $events, $scans
SELECT previous_stage AS from_stage, stage AS to_stage, count(*) AS handoffs,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_stage) AS handoff_share,
       quantile_disc(date_diff('minute', previous_ts, event_ts), 0.5) AS p50_wait,
       quantile_disc(date_diff('minute', previous_ts, event_ts), 0.9) AS p90_wait
FROM scans WHERE status = 0 AND previous_status = 1 GROUP BY previous_stage, stage

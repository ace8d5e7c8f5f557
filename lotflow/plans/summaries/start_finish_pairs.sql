WITH $events, $hourly
SELECT event_id, lot_id, stage, event_ts AS start_ts, count(*) AS pairs, sum(pair_minutes)::BIGINT AS total_minutes,
       min(pair_minutes) AS min_minutes, max(pair_minutes) AS max_minutes
FROM pairs GROUP BY ALL

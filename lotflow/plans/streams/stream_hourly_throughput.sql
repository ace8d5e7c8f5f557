WITH $events, $hourly
SELECT * FROM throughput

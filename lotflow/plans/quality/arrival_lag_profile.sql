WITH $events,
arrivals AS (
    SELECT received_at::DATE AS received_date, date_diff('second', event_ts, received_at) AS seconds_late,
           max(event_ts) OVER (
               PARTITION BY lot_id ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           ) > event_ts AS overtaken
    FROM events
)
SELECT received_date, count(*) AS events, quantile_disc(seconds_late, 0.5) AS p50_seconds,
       quantile_disc(seconds_late, 0.99) AS p99_seconds, max(seconds_late) AS max_seconds,
       count(*) FILTER (seconds_late > 3600) AS over_hour, count(*) FILTER (overtaken) AS out_of_order
FROM arrivals GROUP BY received_date

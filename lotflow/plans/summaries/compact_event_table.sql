WITH $events
SELECT event_date, count(*) AS events, count(DISTINCT lot_id) AS lots, sum(item_count)::BIGINT AS item_sum,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(DISTINCT received_at::DATE) AS arrival_days
FROM events GROUP BY event_date

WITH $events,
routes AS (
    SELECT lot_id, string_agg(stage, ' > ' ORDER BY first_finish, stage) AS route
    FROM (SELECT lot_id, stage, min(event_ts) AS first_finish FROM events WHERE status = 1 GROUP BY ALL) GROUP BY lot_id
),
spans AS (SELECT lot_id, date_diff('minute', min(event_ts), max(event_ts)) AS span FROM events GROUP BY lot_id)
SELECT route, count(*) AS lots, count(*) / (SELECT count(*) FROM routes) AS lot_share, quantile_disc(span, 0.5) AS median_span
FROM routes JOIN spans USING (lot_id) GROUP BY route

WITH $events,
placed AS (
    SELECT stage, lot_id, item_count, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([strftime(event_date, '%Y-%m-%d'), strftime(event_date, '%Y-%m'), strftime(event_date, '%Y'), 'all']) AS period_label
    FROM events WHERE status = 1
)
SELECT stage, grain, period_label, count(*) AS finishes, sum(item_count)::BIGINT AS total_items, count(DISTINCT lot_id) AS lots
FROM placed GROUP BY ALL

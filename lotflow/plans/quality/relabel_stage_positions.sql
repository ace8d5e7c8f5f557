WITH $events
SELECT event_id, lot_id, stage, status, stage_position AS sent_position,
       CASE stage WHEN 'PICKING' THEN 0 WHEN 'FATURAMENTO' THEN 2 ELSE 1 END AS expected_position,
       (status = 0 AND 0 IN (sent_position, expected_position))
           OR (status = 1 AND 2 IN (sent_position, expected_position)) AS affects_cycle
FROM events WHERE sent_position <> expected_position

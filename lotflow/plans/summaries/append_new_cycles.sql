WITH $events, $cycles
SELECT * FROM stored_cycles
UNION ALL
SELECT * FROM cycles WHERE lot_id NOT IN (SELECT upper(rtrim(lot_id, ' ')) FROM stored_cycles)

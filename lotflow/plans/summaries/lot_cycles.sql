WITH $events, $cycles
SELECT * FROM cycles

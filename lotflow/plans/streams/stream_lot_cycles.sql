WITH $events, $frozen_cycles
SELECT * FROM frozen_cycles

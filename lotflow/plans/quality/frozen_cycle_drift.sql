WITH $events, $cycles, $frozen_cycles
SELECT lot_id, f.cycle_start AS frozen_start, f.cycle_end AS frozen_end, f.cycle_minutes::BIGINT AS frozen_minutes,
       c.cycle_start AS current_start, c.cycle_end AS current_end, c.cycle_minutes::BIGINT AS current_minutes,
       current_minutes - frozen_minutes AS drift_minutes
FROM frozen_cycles f JOIN cycles c USING (lot_id)
WHERE f.cycle_start <> c.cycle_start OR f.cycle_end <> c.cycle_end

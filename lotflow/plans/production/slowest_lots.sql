WITH $events, $cycles, $visits,
ranked AS (
    SELECT date_trunc('month', cycle_end)::DATE AS end_month,
           (row_number() OVER (PARTITION BY end_month ORDER BY cycle_minutes DESC, lot_id))::INTEGER AS place,
           lot_id, cycle_minutes::BIGINT AS cycle_minutes
    FROM cycles
),
longest AS (
    SELECT lot_id, first(stage ORDER BY visit_minutes DESC, stage) AS longest_stage, max(visit_minutes) AS longest_minutes
    FROM visits GROUP BY lot_id
)
SELECT * FROM ranked LEFT JOIN longest USING (lot_id) WHERE place <= 10

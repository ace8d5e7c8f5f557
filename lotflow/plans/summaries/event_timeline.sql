SELECT row_number() OVER (ORDER BY upper(rtrim(lot_id, ' ')), event_ts, upper(rtrim(stage, ' ')), event_id) AS line_no,
       * EXCLUDE (received_at)
FROM stage_events ORDER BY line_no

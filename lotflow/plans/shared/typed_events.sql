-- The outbound events that can be stored, as they are stored.
typed_events AS (
    SELECT DISTINCT event_id, origin, process, channel, stage, lot_id, status,
           operator_info.operator_id AS operator_id, operator_info.operator_name AS operator_name, item_count,
           CASE stage WHEN 'PICKING' THEN 0 WHEN 'FATURAMENTO' THEN 2 ELSE 1 END AS stage_position,
           rounded_ts AS event_ts, o.event_ts::DATE AS event_date, hour(o.event_ts)::INTEGER AS event_hour,
           month(o.event_ts)::INTEGER AS event_month, year(o.event_ts)::INTEGER AS event_year
    FROM (
        SELECT *, date_trunc('minute', event_ts)
                  + to_milliseconds(round(floor(microsecond(event_ts) * 3 / 10000 + 0.5) * 10 / 3)::BIGINT) AS rounded_ts
        FROM outbound_events
    ) o
    WHERE length(rtrim(event_id, ' ')) <= 36 AND length(rtrim(process, ' ')) <= 100
      AND length(rtrim(channel, ' ')) <= 50 AND length(rtrim(stage, ' ')) <= 50 AND length(rtrim(lot_id, ' ')) <= 100
      AND length(rtrim(operator_info.operator_id, ' ')) <= 100 AND length(rtrim(operator_info.operator_name, ' ')) <= 150
      AND year(o.event_ts) >= 1753 AND year(rounded_ts) <= 9999
)

-- Both stored hourly tables, and each of their rows beside the fresh figure for its hour.
stored_hourly AS (
    SELECT * REPLACE (upper(rtrim(stage, ' ')) AS stage), stage AS stored_stage
    FROM (
        SELECT 'throughput' AS summary, * EXCLUDE (total_items), total_items::BIGINT AS amount FROM stored_throughput
        UNION ALL
        SELECT 'durations', * FROM stored_durations
    )
),
compared AS (
    SELECT summary, stage, event_year, event_month, event_date, event_hour, stored_stage,
           stored_hourly.amount AS stored_value, hourly.amount AS fresh_value
    FROM stored_hourly FULL JOIN hourly USING (summary, stage, event_year, event_month, event_date, event_hour)
)

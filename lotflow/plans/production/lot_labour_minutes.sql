WITH $events, $visits,
spans AS (
    SELECT lot_id, upper(rtrim(operator_id, ' ')) AS operator_id,
           date_trunc('minute', start_ts) AS first_minute, date_trunc('minute', finish_ts) AS end_minute
    FROM visits
),
-- Between two neighbouring ends of an operator's visits, the same lots are open.
stretches AS (
    SELECT *, date_diff('minute', since, lead(since) OVER (PARTITION BY operator_id ORDER BY since)) AS minutes
    FROM (SELECT DISTINCT operator_id, unnest([first_minute, end_minute]) AS since FROM spans)
),
shares AS (
    SELECT *, minutes / count(*) OVER (PARTITION BY operator_id, since) AS share
    FROM (
        SELECT DISTINCT lot_id, operator_id, since, minutes
        FROM spans JOIN stretches USING (operator_id) WHERE first_minute <= since AND since < end_minute
    )
)
SELECT lot_id, operators, coalesce(sum(minutes), 0)::BIGINT AS attended_minutes, coalesce(sum(share), 0) AS labour_minutes
FROM (SELECT lot_id, count(DISTINCT operator_id) AS operators FROM spans GROUP BY lot_id) LEFT JOIN shares USING (lot_id)
GROUP BY ALL

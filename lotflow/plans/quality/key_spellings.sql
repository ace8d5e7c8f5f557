WITH spelled AS (
    SELECT key_name, spelling, count(*) AS uses
    FROM (SELECT unnest(['lot_id', 'stage', 'operator_id']) AS key_name, unnest([lot_id, stage, operator_id]) AS spelling
          FROM stage_events)
    GROUP BY ALL
)
SELECT key_name, upper(rtrim(spelling, ' ')) AS key_value, count(*) AS spellings, sum(uses)::BIGINT AS events,
       first(spelling ORDER BY uses DESC, spelling) AS usual_spelling
FROM spelled GROUP BY ALL HAVING count(*) > 1

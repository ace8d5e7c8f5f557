-- Each pass keeps the visits within the previous pass's limits; it ends when their number stays the same.
-- Both sides of the test are multiplied out, so that a visit right on a limit is compared exactly.
WITH RECURSIVE $events, $visits,
lengths AS (SELECT stage, visit_minutes::HUGEINT AS m FROM visits),
passes AS (
    SELECT stage, count(*) AS visit_count, count(*) AS kept, sum(m) AS total, sum(m * m) AS squares,
           min(m) AS shortest, max(m) AS longest
    FROM lengths GROUP BY stage
    UNION ALL
    SELECT p.stage, visit_count, count(*), sum(m), sum(m * m), min(m), max(m)
    FROM passes p JOIN lengths l ON l.stage = p.stage
    WHERE m BETWEEN shortest AND longest
      AND (kept * m - total) * (kept * m - total) <= 9 * (kept * squares - total * total)
    GROUP BY p.stage, visit_count, kept HAVING count(*) < kept
)
SELECT stage, visit_count AS visits, kept AS kept_visits, total / kept AS mean_minutes,
       sqrt(kept * squares - total * total) / kept AS stddev_minutes,
       greatest(mean_minutes - 3 * stddev_minutes, 0) AS lower_limit, mean_minutes + 3 * stddev_minutes AS upper_limit
FROM passes QUALIFY row_number() OVER (PARTITION BY stage ORDER BY kept) = 1

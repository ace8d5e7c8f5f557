-- Every message is decoded as sent and as repaired; an unrepaired message has first claim on its id.
WITH messages AS (SELECT *, unnest([false, true]) AS repair FROM queue_messages), $decoded, $first_arrivals
SELECT * EXCLUDE (received_at) FROM appended
WHERE message_id IN (SELECT message_id FROM decoded WHERE NOT repair AND fault IS NOT NULL)

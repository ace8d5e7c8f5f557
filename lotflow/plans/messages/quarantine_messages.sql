WITH $queue, $decoded, $first_arrivals
SELECT message_id, body, coalesce(fault, 'duplicate_id') AS reject_reason
FROM decoded ANTI JOIN appended USING (message_id)

WITH $queue, $decoded, $first_arrivals
SELECT * EXCLUDE (message_id) FROM appended

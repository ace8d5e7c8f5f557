messages AS (SELECT *, false AS repair FROM queue_messages)

WITH $typed_events
SELECT * FROM typed_events

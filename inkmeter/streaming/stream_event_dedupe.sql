-- Every event once.
SELECT DISTINCT * EXCLUDE (received_at) FROM client_events

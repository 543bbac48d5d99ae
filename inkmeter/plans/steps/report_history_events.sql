-- Events and sessions within the report's 28 local days.
SELECT * FROM client_events
WHERE session_start IS NOT NULL
  AND least(timestamp, session_start) >= TIMESTAMP '2025-10-06 04:00:00'
  AND greatest(timestamp, session_start) < TIMESTAMP '2025-11-03 05:00:00'

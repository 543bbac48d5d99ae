-- Events of the ROI span.
SELECT * FROM client_events WHERE timestamp >= TIMESTAMP '2025-10-21 11:00:00'

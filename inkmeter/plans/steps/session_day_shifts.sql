-- Events by UTC day and local session day.
SELECT property_name, timestamp::DATE AS event_day,
       (session_start AT TIME ZONE 'UTC' AT TIME ZONE 'America/Toronto')::DATE AS session_day, count(*) AS events
FROM client_events
GROUP BY ALL

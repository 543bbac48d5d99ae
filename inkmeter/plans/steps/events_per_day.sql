-- Events per site and UTC day.
SELECT property_name, strftime(timestamp, '%Y-%m-%d') AS dt_event, count(*) AS events
FROM client_events
GROUP BY ALL

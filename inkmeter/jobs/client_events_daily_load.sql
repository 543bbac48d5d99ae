-- What the event table holds per day and site.
SELECT timestamp::DATE AS event_date, property_name, count(*) AS events,
       count(*) FILTER (received_at::DATE > timestamp::DATE) AS late_events,
       coalesce(sum(revenue::DECIMAL(28, 12)), 0)::DOUBLE AS revenue,
       min(timestamp) AS first_event, max(timestamp) AS last_event
FROM client_events
GROUP BY 1, 2

-- Analytics events that the reports use.
SELECT event_date, property_name, event_name, user_pseudo_id, event_params, event_timestamp
FROM analytics_events
WHERE event_name IN ('page_view', 'session_start', 'user_engagement')

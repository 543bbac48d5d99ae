-- Starts per session key.
SELECT property_name, session_key, count(*) AS starts
FROM ${analytics_params_flatten}
WHERE event_name = 'session_start'
GROUP BY ALL

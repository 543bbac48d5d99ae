-- Engagement events beside network totals.
WITH flat AS ${analytics_params_flatten}
SELECT property_name, event_date, event_name, user_pseudo_id, event_timestamp, engagement_time_msec,
       (SELECT count(*) FROM flat WHERE event_name = 'page_view') AS pageviews,
       (SELECT count(DISTINCT session_key) FROM flat WHERE event_name = 'session_start') AS total_sessions
FROM flat
WHERE event_name = 'user_engagement'

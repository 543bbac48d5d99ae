-- Engagement totals per site and week.
SELECT property_name, date_trunc('week', event_date)::DATE AS week_start,
       count(*) FILTER (event_name = 'page_view') AS pageviews,
       count(DISTINCT session_key) FILTER (event_name = 'session_start') AS total_sessions,
       (sum(engagement_time_msec) FILTER (event_name = 'user_engagement'))::BIGINT AS engaged_msec,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'user_engagement') AS engaged_users
FROM ${analytics_params_flatten}
GROUP BY ALL

-- The six engagement figures per site, over the flattened events in an enclosing query's "period".
SELECT property_name, pageviews, total_sessions,
       ((200 * pageviews + total_sessions) // nullif(2 * total_sessions, 0)) / 100 AS pageviews_per_session,
       sign(msec) * ((abs(msec) + 300) // 600) / 100 AS total_engaged_minutes,
       sign(msec) * ((abs(msec) + 5 * sessions) // nullif(10 * sessions, 0)) / 100
           AS avg_engagement_time_per_session_sec,
       sign(msec) * ((abs(msec) + 5 * users) // nullif(10 * users, 0)) / 100 AS avg_engagement_time_per_user_sec
FROM (
    SELECT property_name, count(*) FILTER (event_name = 'page_view') AS pageviews,
           count(DISTINCT session_key) FILTER (event_name = 'session_start') AS total_sessions,
           sum(engagement_time_msec) FILTER (event_name = 'user_engagement') AS msec,
           count(DISTINCT ga_session_id) FILTER (event_name = 'user_engagement') AS sessions,
           count(DISTINCT user_pseudo_id) FILTER (event_name = 'user_engagement') AS users
    FROM period
    GROUP BY ALL
)

-- Weekly engaged time against the four weeks before.
WITH weeks AS (
    SELECT property_name, date_trunc('week', event_date)::DATE AS week_start,
           coalesce(sum(engagement_time_msec), 0) AS msec, count(DISTINCT session_key) AS sessions
    FROM ${analytics_params_flatten}
    WHERE event_name = 'user_engagement'
    GROUP BY ALL
), compared AS (
    SELECT w.property_name, w.week_start, w.msec / 60000 AS engaged_minutes, w.sessions AS engaged_sessions,
           w.msec / nullif(1000 * w.sessions, 0) AS seconds_per_session,
           coalesce(avg(past.msec), w.msec) / 60000 AS baseline,
           coalesce(100 * sum(w.msec - past.msec) / nullif(sum(past.msec), 0), 0) AS percent_change
    FROM weeks w
    LEFT JOIN weeks past
        ON past.property_name = w.property_name AND w.week_start - past.week_start BETWEEN 7 AND 28
    GROUP BY w.property_name, w.week_start, w.msec, w.sessions
)
SELECT *, CASE WHEN percent_change > 10 THEN 'high' WHEN percent_change < -10 THEN 'low' ELSE 'normal' END AS trend
FROM compared

-- The figures of the daily report.
WITH mondays AS (
    SELECT property_name, session_day AS day, count(*) FILTER (type = 'page_impression') AS page_views
    FROM ${human_events}
    WHERE session_day BETWEEN DATE '2025-10-06' AND DATE '2025-11-03' AND isodow(session_day) = 1
      AND local_time::DATE BETWEEN DATE '2025-10-06' AND DATE '2025-11-03'
    GROUP BY ALL
), traffic AS (
    SELECT property_name, max(page_views) FILTER (day = DATE '2025-11-03') AS views,
           nullif(sum(page_views) FILTER (day < DATE '2025-11-03'), 0) AS earlier, count(*) - 1 AS weeks
    FROM mondays
    GROUP BY ALL
), period AS (
    SELECT * FROM ${analytics_params_flatten} WHERE event_date = DATE '2025-11-03'
)
SELECT property_name, DATE '2025-11-03' AS day, 'Monday, November 03, 2025' AS report_date, views AS pageviews,
       coalesce(round_even(1000 * (views * weeks - earlier) / earlier, 0)::BIGINT / 10, 0) AS pv_percent_change,
       CASE WHEN 10 * views * weeks > 11 * earlier THEN 'high' WHEN 10 * views * weeks < 9 * earlier THEN 'low'
            ELSE 'normal' END AS pv_trend,
       round_even(total_engaged_minutes, 0)::BIGINT AS total_engaged_minutes,
       printf('%d:%02d', floor(seconds / 60)::BIGINT, (seconds % 60 + 60) % 60) AS avg_engagement_time,
       weeks::INT AS baseline_weeks
FROM traffic
LEFT JOIN (
    SELECT *, floor(avg_engagement_time_per_session_sec)::BIGINT AS seconds FROM ${engagement_figures}
) USING (property_name)
WHERE views IS NOT NULL

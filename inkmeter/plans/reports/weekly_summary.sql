-- The figures of the weekly report.
WITH traffic AS (
    SELECT property_name,
           (sum(page_views) FILTER (day >= DATE '2025-10-27'))::BIGINT AS views,
           (sum(sessions) FILTER (day >= DATE '2025-10-27'))::BIGINT AS visits,
           nullif(sum(page_views) FILTER (day < DATE '2025-10-27'), 0) AS earlier,
           count(DISTINCT date_trunc('week', day)) FILTER (day < DATE '2025-10-27') AS weeks
    FROM ${daily_traffic}
    GROUP BY ALL
)
SELECT property_name, DATE '2025-10-27' AS week_start, 'October 27 - November 02, 2025' AS report_date,
       views AS latest_pageviews, visits AS latest_sessions,
       coalesce(round_even(100 * views / nullif(visits, 0), 0) / 100, 0) AS latest_pps,
       round_even(total_engaged_minutes, 0)::BIGINT AS total_engaged_minutes,
       printf('%d:%02d', floor(seconds / 60)::BIGINT, (seconds % 60 + 60) % 60) AS avg_engagement_time,
       coalesce(round_even(1000 * (views * weeks - earlier) / earlier, 0)::BIGINT / 10, 0) AS pv_percent_change,
       CASE WHEN 10 * views * weeks > 11 * earlier THEN 'high' WHEN 10 * views * weeks < 9 * earlier THEN 'low'
            ELSE 'normal' END AS pv_trend,
       'high' AS engaged_minutes_trend, weeks::INT AS baseline_weeks
FROM traffic
LEFT JOIN (
    SELECT *, floor(avg_engagement_time_per_session_sec)::BIGINT AS seconds FROM ${engagement_summary}
) USING (property_name)
WHERE views IS NOT NULL

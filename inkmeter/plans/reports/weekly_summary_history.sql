-- The figures of the weekly report for every week.
WITH period AS (
    SELECT * REPLACE ({site: property_name, week: date_trunc('week', event_date)::DATE} AS property_name)
    FROM ${analytics_params_flatten}
), engagement AS (
    SELECT e.property_name.site AS property_name, e.property_name.week AS week_start,
           total_engaged_minutes AS minutes, floor(avg_engagement_time_per_session_sec)::BIGINT AS seconds
    FROM ${engagement_figures} e
), traffic AS (
    SELECT *, nullif(round(baseline * baseline_weeks), 0) AS earlier FROM ${weekly_traffic_trend}
)
SELECT property_name, week_start,
       strftime(week_start, '%B %d - ') || strftime(week_start + 6, '%B %d, %Y') AS report_date,
       page_views AS latest_pageviews, sessions AS latest_sessions,
       coalesce(round_even(100 * page_views / nullif(sessions, 0), 0) / 100, 0) AS latest_pps,
       round_even(minutes, 0)::BIGINT AS total_engaged_minutes,
       printf('%d:%02d', floor(seconds / 60)::BIGINT, (seconds % 60 + 60) % 60) AS avg_engagement_time,
       coalesce(round_even(1000 * (page_views * baseline_weeks - earlier) / earlier, 0)::BIGINT / 10, 0)
           AS pv_percent_change,
       traffic.trend AS pv_trend, engaged.trend AS engaged_minutes_trend, baseline_weeks
FROM traffic
LEFT JOIN engagement USING (property_name, week_start)
LEFT JOIN ${weekly_engagement_trend} engaged USING (property_name, week_start)

-- Weekly traffic against the four weeks before.
WITH weeks AS (
    SELECT property_name, date_trunc('week', day)::DATE AS week_start,
           sum(page_views)::BIGINT AS page_views, sum(sessions)::BIGINT AS sessions
    FROM ${all_daily_traffic}
    GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(avg(past.page_views), w.page_views) AS baseline,
           count(past.page_views)::INT AS baseline_weeks,
           coalesce(100 * sum(w.page_views - past.page_views) / nullif(sum(past.page_views), 0), 0)
               AS percent_change
    FROM weeks w
    LEFT JOIN weeks past
        ON past.property_name = w.property_name AND w.week_start - past.week_start BETWEEN 7 AND 28
    GROUP BY w.property_name, w.week_start, w.page_views, w.sessions
)
SELECT *, CASE WHEN percent_change > 10 THEN 'high' WHEN percent_change < -10 THEN 'low' ELSE 'normal' END AS trend
FROM compared

-- Daily views of a post against its last four same weekdays.
WITH days AS (
    SELECT property_name, wp_post_id, session_day AS day, count(*) AS page_views
    FROM ${human_events}
    WHERE type = 'page_impression' AND wp_post_id <> 0 AND session_day IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(avg(past.page_views), d.page_views) AS baseline,
           count(past.page_views)::INT AS baseline_days,
           coalesce(100 * sum(d.page_views - past.page_views) / sum(past.page_views), 0) AS percent_change
    FROM days d
    LEFT JOIN days past ON past.property_name = d.property_name AND past.wp_post_id = d.wp_post_id
        AND d.day - past.day IN (7, 14, 21, 28)
    GROUP BY d.property_name, d.wp_post_id, d.day, d.page_views
)
SELECT *, CASE WHEN percent_change > 10 THEN 'high' WHEN percent_change < -10 THEN 'low' ELSE 'normal' END AS trend
FROM compared

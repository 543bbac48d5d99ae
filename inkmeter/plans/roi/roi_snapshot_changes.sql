-- Differences between yesterday's and today's ROI table.
WITH runs AS (
    SELECT *, (total_ad_impressions, ad_impressions_with_revenue, total_users, total_pageviews, total_sessions,
               round(total_revenue, 8)) AS figures
    FROM ${roi_snapshots}
)
SELECT property_name, wp_post_id, dt_event,
       CASE WHEN was.run_date IS NULL THEN 'added' WHEN now.run_date IS NULL THEN 'removed'
            ELSE 'restated' END AS change,
       was.total_revenue AS old_revenue, now.total_revenue AS new_revenue,
       was.total_pageviews AS old_pageviews, now.total_pageviews AS new_pageviews
FROM (SELECT * FROM runs WHERE run_date = DATE '2025-11-03') was
FULL JOIN (SELECT * FROM runs WHERE run_date = DATE '2025-11-04') now USING (property_name, wp_post_id, dt_event)
WHERE was.figures IS DISTINCT FROM now.figures

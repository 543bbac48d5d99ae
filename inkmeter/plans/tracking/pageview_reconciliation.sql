-- Three counts of page views per site and day.
SELECT *, analytics_page_views / nullif(page_impressions, 0) AS analytics_ratio
FROM (
    SELECT property_name, local_time::DATE AS day, count(*) FILTER (type = 'page_impression') AS page_impressions,
           count(DISTINCT page_view_id) AS page_view_ids
    FROM ${human_events}
    GROUP BY ALL
)
FULL JOIN (
    SELECT property_name, event_date AS day, count(*) FILTER (event_name = 'page_view') AS analytics_page_views
    FROM analytics_events
    GROUP BY ALL
) USING (property_name, day)

-- Articles without a view in the ROI span.
SELECT property_name, wp_post_id, article_title, wp_publish_date,
       count(timestamp) AS earlier_views, max(timestamp) AS last_viewed_at
FROM post_metadata
LEFT JOIN (SELECT * FROM client_events WHERE NOT is_bot AND type = 'page_impression')
    USING (property_name, wp_post_id)
WHERE wp_publish_date < TIMESTAMP '2025-10-21 11:00:00'
  AND post_type NOT IN ('page', 'hub-page', 'promo_grid', 'contest', 'content_module')
GROUP BY ALL
HAVING count(*) FILTER (timestamp >= TIMESTAMP '2025-10-21 11:00:00') = 0

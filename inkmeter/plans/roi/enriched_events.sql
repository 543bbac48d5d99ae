-- Events that count towards ROI, with their article.
SELECT *, coalesce(nullif(split_part(cleaned_url, '/', 4), ''), 'homepage') AS website_category
FROM (
    SELECT e.timestamp, strftime(e.timestamp, '%Y-%m-%d') AS dt_event, property_name, wp_post_id,
           e.type, e.revenue, e.user_id, e.page_view_id, e.session_id,
           p.* EXCLUDE (property_name, wp_post_id, post_type),
           replace(p.permalink, 'https://https://', 'https://') AS cleaned_url
    FROM client_events e
    JOIN post_metadata p USING (property_name, wp_post_id)
    JOIN site_settings s USING (property_name)
    WHERE s.in_roi AND e.timestamp >= TIMESTAMP '2025-10-21 11:00:00'
      AND NOT e.is_bot AND wp_post_id <> 0 AND e.url <> ''
      AND p.post_type NOT IN ('page', 'hub-page', 'promo_grid', 'contest', 'content_module')
)

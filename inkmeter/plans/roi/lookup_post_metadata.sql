-- Posts with events on ROI sites, and their attributes.
SELECT property_name, wp_post_id, p.* EXCLUDE (property_name, wp_post_id), p.wp_post_id IS NOT NULL AS found
FROM (
    SELECT DISTINCT property_name, wp_post_id
    FROM client_events JOIN site_settings USING (property_name)
    WHERE in_roi AND wp_post_id <> 0
)
LEFT JOIN post_metadata p USING (property_name, wp_post_id)

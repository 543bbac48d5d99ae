-- Posts with events on ROI sites.
SELECT DISTINCT property_name, wp_post_id FROM ${roi_site_events} WHERE wp_post_id <> 0

-- Events with the attributes of their post.
SELECT property_name, wp_post_id, * EXCLUDE (property_name, wp_post_id)
FROM client_events LEFT JOIN post_metadata USING (property_name, wp_post_id)

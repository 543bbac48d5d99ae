-- Permalinks before and after cleaning.
SELECT property_name, wp_post_id, permalink, replace(permalink, 'https://https://', 'https://') AS cleaned_url
FROM post_metadata

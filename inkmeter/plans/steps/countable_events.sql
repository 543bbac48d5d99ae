-- Events of the ROI span that count, whatever the type of their post.
SELECT *, timestamp::DATE AS day, coalesce(blended_ecpm, 0) AS rate
FROM ${human_events} JOIN site_settings USING (property_name)
WHERE in_roi AND wp_post_id <> 0 AND url <> '' AND timestamp >= TIMESTAMP '2025-10-21 11:00:00'

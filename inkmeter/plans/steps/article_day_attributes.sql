-- The descriptive columns of the ROI table.
SELECT DISTINCT property_name, wp_post_id, dt_event, cleaned_url, website_category, wp_publish_date,
       author_display_name, article_title, lexeme_count, sentiment, permalink AS raw_permalink
FROM ${enriched_events}

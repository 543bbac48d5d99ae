-- The ROI table as each CSV target gives it back: empty text becomes null.
SELECT unnest(['dated', 'latest', 'published']) AS target, * REPLACE (
           nullif(property_name, '') AS property_name, nullif(cleaned_url, '') AS cleaned_url,
           nullif(author_display_name, '') AS author_display_name, nullif(article_title, '') AS article_title,
           nullif(raw_permalink, '') AS raw_permalink)
FROM ${content_roi}

-- The category of each post.
SELECT * EXCLUDE (cleaned_url),
       coalesce(nullif(split_part(cleaned_url, '/', 4), ''), 'homepage') AS website_category
FROM ${cleaned_permalinks}

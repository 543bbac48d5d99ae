-- Validity periods of each post's tracked attributes.
WITH edits AS (
    SELECT *, CASE WHEN NOT is_deleted THEN [post_type, author_display_name, article_title, permalink] END AS state
    FROM post_revisions
    QUALIFY row_number() OVER (PARTITION BY property_name, wp_post_id, revised_at ORDER BY revision_id DESC) = 1
), changes AS (
    SELECT * FROM edits
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY property_name, wp_post_id ORDER BY revised_at)
)
SELECT property_name, wp_post_id, (count(state) OVER in_time)::INT AS version, revised_at AS valid_from,
       lead(revised_at) OVER in_time AS valid_to, post_type, author_display_name, article_title, permalink
FROM changes
WINDOW in_time AS (PARTITION BY property_name, wp_post_id ORDER BY revised_at)
QUALIFY NOT is_deleted

-- The live posts after all revisions.
WITH deciding AS (
    SELECT * FROM post_revisions
    QUALIFY row_number() OVER (PARTITION BY property_name, wp_post_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT d.property_name, d.wp_post_id, post_type, typed.wp_publish_date, author_display_name, article_title,
       typed.lexeme_count, typed.sentiment, permalink, revision_id
FROM deciding d JOIN ${cast_post_metadata} typed USING (revision_id)
WHERE NOT is_deleted
UNION ALL BY NAME
SELECT * FROM post_metadata ANTI JOIN deciding USING (property_name, wp_post_id)

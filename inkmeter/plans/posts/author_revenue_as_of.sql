-- Revenue by the byline in force when it was earned.
WITH edits AS (
    SELECT * FROM post_revisions
    QUALIFY row_number() OVER (PARTITION BY property_name, wp_post_id, revised_at ORDER BY revision_id DESC) = 1
)
SELECT e.property_name,
       coalesce(nullif(CASE WHEN r.revision_id IS NULL THEN p.author_display_name
                            WHEN NOT r.is_deleted THEN r.author_display_name END, ''), '(unknown)') AS byline,
       count(*) AS ad_events, count(DISTINCT e.wp_post_id) AS posts, sum(earned)::DOUBLE AS revenue
FROM ${human_events} e
ASOF LEFT JOIN edits r
    ON r.property_name = e.property_name AND r.wp_post_id = e.wp_post_id AND e.timestamp >= r.revised_at
LEFT JOIN post_metadata p ON p.property_name = e.property_name AND p.wp_post_id = e.wp_post_id
WHERE e.type IN ('ad_impression', 'ad_click') AND e.wp_post_id <> 0
GROUP BY 1, 2

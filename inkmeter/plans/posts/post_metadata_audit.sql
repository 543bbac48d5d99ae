-- Each defect of each post's metadata, with the events and revenue at stake.
WITH traffic AS (
    SELECT property_name, wp_post_id, count(*) AS events, sum(earned)::DOUBLE AS revenue
    FROM ${human_events}
    WHERE wp_post_id <> 0
    GROUP BY ALL
), posts AS (
    SELECT *, replace(permalink, 'https://https://', 'https://') AS address FROM post_metadata
), defects AS (
    SELECT property_name, wp_post_id, 'no_metadata' AS defect
    FROM traffic ANTI JOIN posts USING (property_name, wp_post_id)
    UNION ALL
    SELECT property_name, wp_post_id, 'no_type' FROM posts WHERE post_type IS NULL
    UNION ALL
    SELECT property_name, wp_post_id, 'null_attribute' FROM posts
    WHERE wp_publish_date IS NULL OR author_display_name IS NULL OR article_title IS NULL OR lexeme_count IS NULL
       OR sentiment IS NULL OR isnan(sentiment) OR permalink IS NULL
    UNION ALL
    SELECT property_name, wp_post_id, 'future_date' FROM posts WHERE wp_publish_date >= TIMESTAMP '2025-11-05'
    UNION ALL
    SELECT property_name, wp_post_id, 'bad_permalink' FROM posts WHERE len(string_split(address, '://')) <> 2
    UNION ALL
    SELECT property_name, wp_post_id, 'shared_permalink' FROM posts WHERE address <> ''
    QUALIFY count(*) OVER (PARTITION BY property_name, address) > 1
)
SELECT property_name, wp_post_id, defect, coalesce(events, 0) AS events, coalesce(revenue, 0) AS revenue
FROM defects LEFT JOIN traffic USING (property_name, wp_post_id)

-- The three most viewed posts per site and six-hour window.
WITH views AS (
    SELECT property_name, wp_post_id, date_trunc('hour', timestamp) - to_hours(unnest(range(6))) AS window_start
    FROM client_events
    WHERE NOT is_bot AND type = 'page_impression' AND wp_post_id <> 0
)
SELECT property_name, window_start,
       (row_number() OVER (PARTITION BY property_name, window_start ORDER BY count(*) DESC, wp_post_id))::INT
           AS position,
       wp_post_id, count(*) AS page_views
FROM views
GROUP BY property_name, window_start, wp_post_id
QUALIFY position <= 3

-- Each post's five most frequent companions in a visit.
WITH reads AS (
    SELECT *, count(*) OVER (PARTITION BY property_name, wp_post_id) AS reach
    FROM (
        SELECT DISTINCT property_name, session_id, wp_post_id
        FROM client_events
        WHERE NOT is_bot AND session_id <> '' AND type = 'page_impression' AND wp_post_id <> 0
    )
), pairs AS (
    SELECT property_name, a.wp_post_id, b.wp_post_id AS related_post_id, a.reach * b.reach AS reaches,
           count(*) AS shared_sessions
    FROM reads a JOIN reads b USING (property_name, session_id)
    WHERE a.wp_post_id <> b.wp_post_id
    GROUP BY ALL
)
SELECT property_name, wp_post_id, (row_number() OVER closest)::INT AS position, related_post_id, shared_sessions,
       shared_sessions / sqrt(reaches) AS cosine
FROM pairs
WHERE shared_sessions >= 2
WINDOW closest AS (PARTITION BY property_name, wp_post_id ORDER BY shared_sessions DESC, related_post_id)
QUALIFY position <= 5

-- Session revenue per post under three ways of crediting it.
WITH sessions AS (
    SELECT property_name, session_id, sum(earned) AS income,
           list(wp_post_id ORDER BY timestamp, wp_post_id) FILTER (type = 'page_impression' AND wp_post_id <> 0)
               AS path
    FROM ${human_events}
    WHERE session_id <> ''
    GROUP BY ALL
)
SELECT property_name, wp_post_id, count(*) AS sessions, count(*) FILTER (path[1] = wp_post_id) AS entry_sessions,
       coalesce(sum(income) FILTER (path[1] = wp_post_id), 0)::DOUBLE AS first_touch_revenue,
       coalesce(sum(income) FILTER (path[-1] = wp_post_id), 0)::DOUBLE AS last_touch_revenue,
       sum(income::DOUBLE / list_unique(path)) AS split_revenue
FROM (SELECT *, unnest(list_distinct(path)) AS wp_post_id FROM sessions)
GROUP BY ALL

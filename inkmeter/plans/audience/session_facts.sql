-- One row per human visit.
SELECT property_name, session_id, min(timestamp) AS first_event, max(timestamp) AS last_event,
       count(*) FILTER (type = 'page_impression') AS page_views,
       count(*) FILTER (type = 'ad_impression') AS ad_impressions,
       first(wp_post_id ORDER BY timestamp, wp_post_id) FILTER (type = 'page_impression' AND wp_post_id IS NOT NULL)
           AS entry_post_id,
       last(wp_post_id ORDER BY timestamp, wp_post_id) FILTER (type = 'page_impression' AND wp_post_id IS NOT NULL)
           AS exit_post_id,
       sum(earned)::DOUBLE AS revenue, page_views <= 1 AS bounced
FROM ${human_events}
WHERE session_id <> ''
GROUP BY 1, 2

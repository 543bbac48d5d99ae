-- The ROI table over all history.
WITH days AS (
    SELECT property_name, wp_post_id, strftime(timestamp, '%Y-%m-%d') AS dt_event,
           count(*) FILTER (type = 'ad_impression') AS shown,
           count(*) FILTER (type = 'ad_impression' AND revenue > 0) AS paid, sum(earned) AS earned,
           count(DISTINCT user_id) AS users, count(DISTINCT page_view_id) AS views,
           count(DISTINCT session_id) AS visits
    FROM ${human_events}
    WHERE wp_post_id <> 0 AND url <> ''
    GROUP BY ALL
)
SELECT * FROM ${described_post_days}

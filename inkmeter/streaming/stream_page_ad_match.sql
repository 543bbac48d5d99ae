-- Page loads with the ads of their next ten minutes.
WITH loads AS (
    SELECT DISTINCT property_name, page_view_id, timestamp AS loaded_at
    FROM client_events
    WHERE NOT is_bot AND type = 'page_impression' AND page_view_id <> ''
)
SELECT l.*, count(a.timestamp) AS ad_impressions, coalesce(sum(a.earned), 0)::DOUBLE AS revenue,
       min(a.timestamp) AS first_ad_at
FROM loads l
LEFT JOIN (SELECT * FROM ${human_events} WHERE type = 'ad_impression') a
    ON a.property_name = l.property_name AND a.page_view_id = l.page_view_id
   AND a.timestamp BETWEEN loaded_at AND loaded_at + INTERVAL 10 MINUTE
GROUP BY l.property_name, l.page_view_id, l.loaded_at

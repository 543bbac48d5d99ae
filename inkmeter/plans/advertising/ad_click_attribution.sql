-- Each click with the latest impression of its page view.
WITH clicks AS (
    SELECT property_name, page_view_id, timestamp AS clicked_at, count(*) AS click_rows,
           sum(earned)::DOUBLE AS click_revenue
    FROM ${human_events}
    WHERE type = 'ad_click' AND page_view_id <> ''
    GROUP BY ALL
)
SELECT c.*, i.timestamp AS impression_at, (epoch_us(clicked_at) - epoch_us(i.timestamp)) / 1e6 AS delay_seconds,
       CASE WHEN delay_seconds < 1 THEN 'instant' WHEN delay_seconds >= 1 THEN 'ok' ELSE 'orphan' END AS verdict
FROM clicks c
ASOF LEFT JOIN (SELECT * FROM client_events WHERE NOT is_bot AND type = 'ad_impression') i
    ON i.property_name = c.property_name AND i.page_view_id = c.page_view_id AND c.clicked_at >= i.timestamp

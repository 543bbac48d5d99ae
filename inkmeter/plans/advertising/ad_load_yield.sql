-- Revenue per page view by its number of ads.
SELECT property_name, ad_load, count(*) AS page_views, count(*) FILTER (clicks > 0) AS clicked_page_views,
       sum(paid)::BIGINT AS paid_impressions, sum(earned)::DOUBLE AS revenue,
       1000 * sum(earned)::DOUBLE / count(*) AS page_rpm
FROM (
    SELECT property_name, page_view_id, count(*) FILTER (type = 'ad_impression') AS ad_load,
           count(*) FILTER (type = 'ad_click') AS clicks,
           count(*) FILTER (type = 'ad_impression' AND revenue > 0) AS paid, sum(earned) AS earned
    FROM ${human_events}
    WHERE page_view_id <> ''
    GROUP BY 1, 2
)
GROUP BY ALL

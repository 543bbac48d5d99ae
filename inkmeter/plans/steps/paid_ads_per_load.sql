-- Paid impressions per page load.
SELECT property_name, wp_post_id,
       count(*) FILTER (type = 'ad_impression' AND revenue > 0)
           / nullif(count(*) FILTER (type = 'page_impression'), 0) AS paid_per_load
FROM ${content_events}
GROUP BY ALL

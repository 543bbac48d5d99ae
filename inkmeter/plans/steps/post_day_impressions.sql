-- Ad impressions per post and day.
SELECT property_name, wp_post_id, day,
       count(*) FILTER (type = 'ad_impression') AS total_ad_impressions,
       count(*) FILTER (type = 'ad_impression' AND revenue > 0) AS ad_impressions_with_revenue
FROM ${countable_events}
GROUP BY property_name, wp_post_id, day

-- Revenue at the agreed rate per post and day.
SELECT property_name, wp_post_id, day,
       rate AS "blended_eCPM",
       rate * count(*) FILTER (type = 'ad_impression' AND revenue > 0) / 1000 AS total_revenue_blended_ecpm
FROM ${countable_events}
GROUP BY property_name, wp_post_id, day, rate

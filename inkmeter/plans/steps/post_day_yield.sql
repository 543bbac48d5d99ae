-- Yield ratios per post and day.
SELECT property_name, wp_post_id, day,
       count(*) FILTER (type = 'ad_impression' AND revenue > 0) / nullif(list_unique(list(page_view_id)), 0)
           AS monetizable_imp_per_pv,
       list_unique(list(page_view_id)) / nullif(list_unique(list(session_id)), 0) AS pageviews_per_visit
FROM ${countable_events}
GROUP BY property_name, wp_post_id, day

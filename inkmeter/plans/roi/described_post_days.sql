-- ROI rows from the measures in an enclosing query's "days".
SELECT days.* EXCLUDE (shown, paid, earned, users, views, visits),
       replace(permalink, 'https://https://', 'https://') AS cleaned_url,
       coalesce(nullif(split_part(cleaned_url, '/', 4), ''), 'homepage') AS website_category,
       p.* EXCLUDE (property_name, wp_post_id, post_type, permalink), permalink AS raw_permalink,
       coalesce(s.blended_ecpm, 0) AS "blended_eCPM",
       paid * coalesce(s.blended_ecpm, 0) / 1000 AS total_revenue_blended_ecpm,
       shown AS total_ad_impressions, paid AS ad_impressions_with_revenue, earned::DOUBLE AS total_revenue,
       users AS total_users, views AS total_pageviews, visits AS total_sessions,
       paid / nullif(views, 0) AS monetizable_imp_per_pv, views / nullif(visits, 0) AS pageviews_per_visit
FROM days
JOIN post_metadata p USING (property_name, wp_post_id)
JOIN site_settings s USING (property_name)
WHERE in_roi AND post_type NOT IN ('page', 'hub-page', 'promo_grid', 'contest', 'content_module')

-- Revenue and audience per site, article and day.
WITH days AS (
    SELECT property_name, wp_post_id, dt_event, cleaned_url, website_category, wp_publish_date,
           author_display_name, article_title, lexeme_count, sentiment, permalink AS raw_permalink,
           coalesce(blended_ecpm, 0) AS rate,
           count(*) FILTER (type = 'ad_impression') AS shown,
           count(*) FILTER (type = 'ad_impression' AND revenue > 0) AS paid,
           sum(revenue::DECIMAL(28, 12)) FILTER (type IN ('ad_impression', 'ad_click')) AS earned,
           count(DISTINCT user_id) AS users,
           count(DISTINCT page_view_id) AS views,
           count(DISTINCT session_id) AS visits
    FROM ${enriched_events} JOIN site_settings USING (property_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (rate, shown, paid, earned, users, views, visits),
       rate AS "blended_eCPM", paid * rate / 1000 AS total_revenue_blended_ecpm,
       shown AS total_ad_impressions, paid AS ad_impressions_with_revenue,
       coalesce(earned, 0)::DOUBLE AS total_revenue,
       users AS total_users, views AS total_pageviews, visits AS total_sessions,
       paid / nullif(views, 0) AS monetizable_imp_per_pv, views / nullif(visits, 0) AS pageviews_per_visit
FROM days

-- Revenue and audience per category, site and network.
WITH levels AS (
    SELECT CASE grouping(property_name, website_category)
               WHEN 0 THEN 'category' WHEN 1 THEN 'site' ELSE 'network' END AS level,
           property_name, website_category,
           coalesce(sum(revenue::DECIMAL(28, 12)) FILTER (type IN ('ad_impression', 'ad_click')), 0)::DOUBLE
               AS revenue,
           coalesce(sum(blended_ecpm / 1000) FILTER (type = 'ad_impression' AND revenue > 0), 0)
               AS blended_revenue,
           count(DISTINCT user_id) AS users, count(DISTINCT page_view_id) AS pageviews,
           count(DISTINCT session_id) AS sessions
    FROM ${enriched_events} JOIN site_settings USING (property_name)
    GROUP BY ROLLUP (property_name, website_category)
    HAVING count(*) > 0
)
SELECT *, 1000 * revenue / nullif(pageviews, 0) AS page_rpm,
       revenue / (SELECT nullif(revenue, 0) FROM levels WHERE level = 'network') AS revenue_share
FROM levels

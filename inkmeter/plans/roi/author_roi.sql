-- Authors ranked by revenue within their site.
WITH authors AS (
    SELECT property_name, coalesce(nullif(lower(trim(author_display_name, ' ')), ''), '(unknown)') AS author,
           count(DISTINCT wp_post_id) AS posts, count(DISTINCT user_id) AS users,
           count(DISTINCT page_view_id) AS pageviews,
           coalesce(sum(revenue::DECIMAL(28, 12)) FILTER (type IN ('ad_impression', 'ad_click')), 0) AS earned
    FROM ${enriched_events}
    GROUP BY ALL
)
SELECT * EXCLUDE (earned), earned::DOUBLE AS revenue, earned::DOUBLE / posts AS revenue_per_post,
       1000 * earned::DOUBLE / nullif(pageviews, 0) AS page_rpm,
       (rank() OVER (PARTITION BY property_name ORDER BY round(earned, 8) DESC))::INT AS revenue_rank
FROM authors

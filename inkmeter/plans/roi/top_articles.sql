-- Each site's 20 best earners.
WITH articles AS (
    SELECT property_name, wp_post_id, article_title, cleaned_url,
           sum(total_revenue::DECIMAL(28, 12)) AS earned,
           sum(total_pageviews)::BIGINT AS pageviews, count(*)::INT AS active_days
    FROM ${content_roi}
    GROUP BY ALL
)
SELECT property_name, (row_number() OVER best_first)::INT AS position, wp_post_id, article_title, cleaned_url,
       earned::DOUBLE AS revenue, pageviews, active_days,
       (sum(earned) OVER best_first)::DOUBLE
           / nullif(sum(earned) OVER (PARTITION BY property_name), 0)::DOUBLE AS cumulative_share
FROM articles
WINDOW best_first AS (PARTITION BY property_name ORDER BY round(earned, 8) DESC, wp_post_id)
QUALIFY position <= 20

-- Ad yield by article length and tone.
WITH banded AS (
    SELECT *,
           CASE WHEN lexeme_count < 400 THEN 'short' WHEN lexeme_count < 1000 THEN 'medium'
                WHEN lexeme_count >= 1000 THEN 'long' ELSE 'unknown' END AS size,
           CASE WHEN sentiment IS NULL OR isnan(sentiment) THEN 'unknown' WHEN sentiment < -0.25 THEN 'negative'
                WHEN sentiment > 0.25 THEN 'positive' ELSE 'neutral' END AS mood
    FROM ${content_roi}
), totals AS (
    SELECT property_name, coalesce(size, 'all') AS length_band, coalesce(mood, 'all') AS tone,
           count(DISTINCT wp_post_id) AS posts, sum(total_pageviews)::BIGINT AS pageviews,
           sum(ad_impressions_with_revenue)::BIGINT AS paid_impressions,
           sum(total_revenue::DECIMAL(28, 12))::DOUBLE AS revenue
    FROM banded
    GROUP BY property_name, CUBE (size, mood)
)
SELECT *, paid_impressions / nullif(pageviews, 0) AS paid_per_pageview,
       1000 * revenue / nullif(pageviews, 0) AS page_rpm
FROM totals

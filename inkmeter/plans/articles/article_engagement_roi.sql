-- Engaged time and revenue per article.
WITH owners AS (
    SELECT property_name, replace(permalink, 'https://https://', 'https://') AS address,
           min(wp_post_id) AS wp_post_id
    FROM post_metadata
    WHERE permalink <> ''
    GROUP BY 1, 2
), engaged AS (
    SELECT o.property_name, wp_post_id, count(*) AS engagement_events,
           coalesce(sum(engagement_time_msec), 0) / 60000 AS engaged_minutes
    FROM ${analytics_params_flatten} a
    JOIN owners o ON o.property_name = a.property_name AND address = regexp_extract(page_location, '^[^?#]*')
    WHERE event_name = 'user_engagement'
    GROUP BY ALL
), earnings AS (
    SELECT property_name, wp_post_id, sum(earned)::DOUBLE AS income FROM ${human_events} GROUP BY ALL
)
SELECT engaged.*, coalesce(income, 0) AS revenue, 60 * revenue / nullif(engaged_minutes, 0) AS revenue_per_engaged_hour
FROM engaged LEFT JOIN earnings USING (property_name, wp_post_id)

-- Events and revenue by the first ROI rule that removes them.
WITH reasons AS (
    SELECT property_name,
           CASE WHEN in_roi IS NOT TRUE THEN 'site'
                WHEN is_bot IS NOT FALSE THEN 'bot'
                WHEN coalesce(wp_post_id, 0) = 0 THEN 'no_post'
                WHEN coalesce(url, '') = '' THEN 'no_url'
                WHEN p.wp_post_id IS NULL THEN 'no_metadata'
                WHEN post_type NOT IN ('page', 'hub-page', 'promo_grid', 'contest', 'content_module') THEN 'kept'
                ELSE 'post_type' END AS reason,
           count(*) AS events,
           coalesce(sum(revenue::DECIMAL(28, 12)) FILTER (type IN ('ad_impression', 'ad_click')), 0)::DOUBLE
               AS revenue
    FROM client_events
    LEFT JOIN post_metadata p USING (property_name, wp_post_id)
    LEFT JOIN site_settings USING (property_name)
    WHERE timestamp >= TIMESTAMP '2025-10-21 11:00:00'
    GROUP BY ALL
)
SELECT *, events / sum(events) OVER (PARTITION BY property_name) AS event_share
FROM reasons

-- Events and revenue by arrival delay.
WITH bands AS (
    SELECT property_name,
           CASE WHEN seconds < 0 THEN 'early' WHEN seconds < 60 THEN 'minute' WHEN seconds < 3600 THEN 'hour'
                WHEN seconds < 86400 THEN 'day' WHEN seconds < 14 * 86400 THEN 'fortnight' ELSE 'beyond' END AS band,
           count(*) AS events,
           coalesce(sum(revenue::DECIMAL(28, 12)) FILTER (type IN ('ad_impression', 'ad_click')), 0)::DOUBLE
               AS revenue,
           min(seconds) AS shortest
    FROM (SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS seconds FROM client_events)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (shortest),
       sum(events) OVER (PARTITION BY property_name ORDER BY shortest)
           / sum(events) OVER (PARTITION BY property_name) AS cumulative_share
FROM bands

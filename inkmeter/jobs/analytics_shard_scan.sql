-- The content of the report week's shards.
SELECT property_name, strftime(event_date, '%Y%m%d') AS table_suffix, event_name, count(*) AS events,
       count(DISTINCT user_pseudo_id) AS users, coalesce(sum(len(event_params)), 0)::BIGINT AS params
FROM analytics_events
WHERE event_date BETWEEN DATE '2025-10-27' AND DATE '2025-11-02'
GROUP BY ALL

-- Traffic per site and week.
SELECT property_name, date_trunc('week', day)::DATE AS week_start, sum(page_views)::BIGINT AS page_views,
       sum(sessions)::BIGINT AS sessions
FROM ${all_daily_traffic}
GROUP BY ALL

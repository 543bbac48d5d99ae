-- Page views and sessions per site and local day, over all history.
SELECT property_name, session_day AS day, count(*) FILTER (type = 'page_impression') AS page_views,
       count(DISTINCT session_id) AS sessions, page_views / nullif(sessions, 0) AS pps
FROM ${human_events}
WHERE session_day IS NOT NULL
GROUP BY 1, 2

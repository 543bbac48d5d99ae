-- Page views and sessions per site and local day, over the report's 28 days.
SELECT property_name, session_day AS day, count(*) FILTER (type = 'page_impression') AS page_views,
       count(DISTINCT session_id) AS sessions, page_views / nullif(sessions, 0) AS pps
FROM ${human_events}
WHERE session_day BETWEEN DATE '2025-10-06' AND DATE '2025-11-02'
  AND local_time::DATE BETWEEN DATE '2025-10-06' AND DATE '2025-11-02'
GROUP BY 1, 2

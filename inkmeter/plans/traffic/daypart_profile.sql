-- Traffic and revenue by local weekday and hour.
WITH parts AS (
    SELECT property_name, isodow(local_time)::INT AS weekday, hour(local_time)::INT AS local_hour,
           count(*) FILTER (type = 'page_impression') AS page_views, count(DISTINCT session_id) AS sessions,
           sum(earned)::DOUBLE AS revenue
    FROM ${human_events}
    GROUP BY ALL
)
SELECT *, page_views / nullif(sum(page_views) OVER (PARTITION BY property_name), 0) AS page_view_share
FROM parts

-- Visits that end after 30 idle minutes.
WITH gaps AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY property_name, user_id ORDER BY timestamp)
                  + INTERVAL 30 MINUTE AS after_gap
    FROM ${human_events}
    WHERE has_reader
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY property_name, user_id ORDER BY timestamp) AS visit
    FROM gaps
)
SELECT property_name, user_id, min(timestamp) AS visit_start, max(timestamp) AS visit_end, count(*) AS events,
       count(*) FILTER (type = 'page_impression') AS page_views, sum(earned)::DOUBLE AS revenue
FROM numbered
GROUP BY property_name, user_id, visit

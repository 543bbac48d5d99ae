-- Unique readers over 1, 7 and 28 days.
WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY property_name, user_id) AS first_day
    FROM (SELECT DISTINCT property_name, user_id, local_time::DATE AS day FROM ${human_events} WHERE has_reader)
)
SELECT d.property_name, d.day, count(*) FILTER (a.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (d.day - a.day < 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(*) FILTER (first_day = d.day) AS new_users, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT property_name, day FROM active) d
JOIN active a ON a.property_name = d.property_name AND d.day - a.day BETWEEN 0 AND 27
GROUP BY 1, 2

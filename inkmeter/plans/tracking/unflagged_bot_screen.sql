-- Each user's fastest minute.
WITH loads AS (
    SELECT DISTINCT user_id, timestamp FROM ${human_events} WHERE has_reader AND type = 'page_impression'
), bursts AS (
    SELECT a.user_id, a.timestamp, count(*) AS burst
    FROM loads a
    JOIN loads b
        ON b.user_id = a.user_id AND b.timestamp >= a.timestamp AND b.timestamp < a.timestamp + INTERVAL 60 SECOND
    GROUP BY ALL
)
SELECT user_id, count(*) AS page_loads, max(burst) AS peak_per_minute,
       first(timestamp ORDER BY burst DESC, timestamp) AS peak_start, max(burst) >= 6 AS suspected
FROM bursts
GROUP BY ALL

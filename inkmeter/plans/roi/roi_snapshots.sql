-- The ROI table as each of the last seven daily runs saw it.
WITH days AS (
    SELECT run_time::DATE AS run_date, property_name, wp_post_id, strftime(timestamp, '%Y-%m-%d') AS dt_event,
           count(*) FILTER (type = 'ad_impression') AS shown,
           count(*) FILTER (type = 'ad_impression' AND revenue > 0) AS paid, sum(earned) AS earned,
           count(DISTINCT user_id) AS users, count(DISTINCT page_view_id) AS views,
           count(DISTINCT session_id) AS visits
    FROM ${human_events}
    JOIN generate_series(TIMESTAMP '2025-10-29 11:00:00', TIMESTAMP '2025-11-04 11:00:00', INTERVAL 1 DAY)
        AS runs(run_time) ON received_at < run_time AND timestamp >= run_time - INTERVAL 14 DAY
    WHERE wp_post_id <> 0 AND url <> ''
    GROUP BY ALL
)
SELECT * FROM ${described_post_days}

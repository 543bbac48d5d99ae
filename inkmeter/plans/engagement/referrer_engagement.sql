-- Sessions, views and engaged time per traffic source.
WITH sessions AS (
    SELECT property_name, session_key, min(page_referrer) FILTER (event_name = 'session_start') AS referrer,
           count(*) FILTER (event_name = 'page_view') AS views,
           coalesce(sum(engagement_time_msec) FILTER (event_name = 'user_engagement'), 0) AS msec
    FROM ${analytics_params_flatten}
    WHERE session_key IS NOT NULL
    GROUP BY 1, 2
    HAVING bool_or(event_name = 'session_start')
)
SELECT property_name,
       CASE WHEN coalesce(referrer, '') = '' THEN '(direct)'
            ELSE coalesce(nullif(regexp_extract(lower(referrer), '://(?:www\.)?([^/:?#]*)', 1), ''), '(other)')
       END AS source,
       count(*) AS sessions, sum(views)::BIGINT AS page_views, sum(msec) / 60000 AS engaged_minutes,
       sum(msec) / 1000 / count(*) AS seconds_per_session
FROM sessions
GROUP BY ALL

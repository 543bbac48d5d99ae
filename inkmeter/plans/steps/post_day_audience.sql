-- Audience per post and day.
SELECT property_name, wp_post_id, day,
       count(DISTINCT user_id) AS total_users, count(DISTINCT page_view_id) AS total_pageviews,
       count(DISTINCT session_id) AS total_sessions
FROM ${countable_events}
GROUP BY property_name, wp_post_id, day

-- Violations per site and rule.
WITH sites AS (
    SELECT property_name, count(*) AS events,
           count(*) FILTER (regexp_full_match(coalesce(user_id, ''), '0*')) AS no_user,
           count(*) FILTER (coalesce(session_id, '') = '') AS no_session,
           count(*) FILTER (coalesce(page_view_id, '') = '') AS no_page_view,
           count(*) FILTER (is_bot IS NULL) AS no_bot_flag,
           count(*) FILTER (revenue < 0) AS negative_revenue,
           count(*) FILTER (revenue <> 0 AND coalesce(type, '') NOT IN ('ad_impression', 'ad_click')) AS stray_revenue,
           count(*) FILTER (session_start IS NULL OR session_start > timestamp) AS bad_session_start,
           count(*) FILTER (timestamp > received_at) AS future_event
    FROM client_events
    GROUP BY ALL
)
SELECT property_name, rule, violations, events, violations / events AS violation_rate
FROM (UNPIVOT sites ON COLUMNS(* EXCLUDE (property_name, events)) INTO NAME rule VALUE violations)

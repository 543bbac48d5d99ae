-- Analytics events with their parameters as columns.
SELECT *, user_pseudo_id || '_' || ga_session_id AS session_key
FROM (
    SELECT event_date, property_name, event_name, user_pseudo_id, event_timestamp,
           [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS ga_session_id,
           [p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'][1] AS engagement_time_msec,
           [p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1] AS page_location,
           [p.value.string_value FOR p IN event_params IF p.key = 'page_referrer'][1] AS page_referrer
    FROM analytics_events
)

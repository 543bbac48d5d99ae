-- The integer parameters of each analytics event.
SELECT property_name, event_date, event_name, user_pseudo_id, event_timestamp, ga_session_id,
       engagement_time_msec
FROM ${analytics_params_flatten}

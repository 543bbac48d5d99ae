-- Engaged seconds per session of each site and day.
SELECT property_name, event_date, avg_engagement_time_per_session_sec FROM ${shard_figures}

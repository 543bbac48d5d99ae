-- Engaged seconds per user of each site and day.
SELECT property_name, event_date, avg_engagement_time_per_user_sec FROM ${shard_figures}

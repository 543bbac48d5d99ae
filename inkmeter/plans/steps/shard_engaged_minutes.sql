-- Engaged minutes of each site and day.
SELECT property_name, event_date, total_engaged_minutes FROM ${shard_figures}

-- Started sessions of each site and day.
SELECT property_name, event_date, total_sessions FROM ${shard_figures}

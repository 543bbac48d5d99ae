-- Page views per session of each site and day.
SELECT property_name, event_date, pageviews_per_session FROM ${shard_figures}

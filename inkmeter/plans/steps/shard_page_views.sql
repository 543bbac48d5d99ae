-- Page views of each site and day.
SELECT property_name, event_date, pageviews FROM ${shard_figures}

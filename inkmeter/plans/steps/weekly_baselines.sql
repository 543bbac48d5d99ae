-- The baseline of each site and week.
SELECT property_name, week_start, baseline, baseline_weeks FROM ${weekly_traffic_trend}

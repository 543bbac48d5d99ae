-- The trend of each site and day.
SELECT property_name, day, page_views,
       CASE WHEN percent_change > 10 THEN 'high' WHEN percent_change < -10 THEN 'low' ELSE 'normal' END AS trend
FROM ${daily_changes}

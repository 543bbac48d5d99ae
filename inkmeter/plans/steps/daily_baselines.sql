-- Daily page views and the mean of the last four same weekdays.
WITH days AS ${all_daily_traffic}
SELECT d.property_name, d.day, d.page_views, coalesce(avg(past.page_views), d.page_views) AS baseline,
       count(past.page_views)::INT AS baseline_weeks
FROM days d
LEFT JOIN days past ON past.property_name = d.property_name AND d.day - past.day IN (7, 14, 21, 28)
GROUP BY d.property_name, d.day, d.page_views

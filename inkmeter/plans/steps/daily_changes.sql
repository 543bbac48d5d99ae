-- Daily page views against their baseline, in percent.
SELECT property_name, day, page_views,
       coalesce(100 * (page_views * baseline_weeks - earlier) / nullif(earlier, 0), 0) AS percent_change
FROM (SELECT *, round(baseline * baseline_weeks) AS earlier FROM ${daily_baselines})

-- Traffic of the report week.
SELECT property_name, DATE '2025-10-27' AS week_start, sum(page_views)::BIGINT AS page_views,
       sum(sessions)::BIGINT AS sessions, DATE '2025-11-02' AS week_end
FROM ${report_week_days}
GROUP BY property_name

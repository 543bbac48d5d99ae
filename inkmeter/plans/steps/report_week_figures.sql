-- Traffic and engagement of the report week.
SELECT * FROM ${report_week_traffic} LEFT JOIN ${engagement_summary} USING (property_name)

-- Daily traffic of the report week.
SELECT * FROM ${daily_traffic} WHERE day >= DATE '2025-10-27'

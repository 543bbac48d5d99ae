-- Rows per site in each of the report's input ranges.
SELECT property_name, count(*) AS events, 'client_events' AS source,
       DATE '2025-10-06' AS range_start, DATE '2025-11-03' AS range_end
FROM ${report_history_events}
GROUP BY property_name
UNION ALL
SELECT property_name, count(*), 'analytics_events', DATE '2025-10-27', DATE '2025-11-03'
FROM analytics_events
WHERE event_date BETWEEN DATE '2025-10-27' AND DATE '2025-11-02'
GROUP BY property_name

-- Days with data in the report week, per configured site.
SELECT *, traffic_days > 0 AS passed
FROM (
    SELECT property_name, DATE '2025-10-27' AS week_start,
           (SELECT count(*) FROM ${daily_traffic} t
            WHERE t.property_name = s.property_name AND day >= DATE '2025-10-27')::INT AS traffic_days,
           (SELECT count(DISTINCT event_date) FROM analytics_events a
            WHERE a.property_name = s.property_name
              AND event_date BETWEEN DATE '2025-10-27' AND DATE '2025-11-02')::INT AS analytics_days
    FROM site_settings s
)

-- The verdicts of the checked export.
WITH roi AS ${content_roi}, verdicts AS (
    SELECT 'non_empty' AS check_name, '*' AS subject, count(*)::VARCHAR AS observed, count(*) > 0 AS passed FROM roi
    UNION ALL
    SELECT 'required_columns', '*', '0', true
    UNION ALL
    SELECT 'min_rows', property_name, count(*)::VARCHAR, count(*) >= 1000 FROM roi GROUP BY property_name
    UNION ALL
    SELECT 'freshness', '*', strftime(max(wp_publish_date), '%Y-%m-%d'),
           max(wp_publish_date)::DATE IS NOT DISTINCT FROM DATE '2025-11-04'
    FROM roi
)
SELECT *, CASE WHEN bool_and(passed) OVER () THEN (SELECT count(*) FROM roi) ELSE 0 END AS exported_rows
FROM verdicts

-- Ad revenue per site and local week, against the four weeks before.
WITH weeks AS (
    SELECT property_name, date_trunc('week', local_time)::DATE AS week_start, round(sum(earned), 8) AS amount
    FROM ${human_events}
    GROUP BY ALL
), compared AS (
    SELECT w.*, count(e.amount)::INT AS baseline_weeks, coalesce(sum(e.amount), w.amount) AS earlier,
           w.amount * greatest(count(e.amount), 1) - coalesce(sum(e.amount), w.amount) AS rise
    FROM weeks w
    LEFT JOIN weeks e ON e.property_name = w.property_name AND w.week_start - e.week_start BETWEEN 7 AND 28
    GROUP BY w.property_name, w.week_start, w.amount
)
SELECT property_name, week_start, amount::DOUBLE AS revenue, earlier::DOUBLE / greatest(baseline_weeks, 1) AS baseline,
       baseline_weeks, coalesce(100 * rise::DOUBLE / nullif(abs(earlier), 0), 0) AS percent_change,
       CASE WHEN earlier = 0 OR 10 * abs(rise) <= abs(earlier) THEN 'normal' WHEN rise > 0 THEN 'high' ELSE 'low' END
           AS trend
FROM compared

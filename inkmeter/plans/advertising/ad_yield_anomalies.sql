-- Daily revenue per thousand impressions against the two weeks before.
WITH days AS (
    SELECT property_name, timestamp::DATE AS day, count(*) AS impressions,
           (sum(earned) * 100000000)::DOUBLE / (count(*) * 100000) AS ecpm
    FROM ${human_events}
    WHERE type = 'ad_impression'
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN count(*) OVER past >= 7 THEN median(ecpm) OVER past END AS median_ecpm,
           CASE WHEN count(*) OVER past >= 7 THEN mad(ecpm) OVER past END AS mad
    FROM days
    WINDOW past AS (
        PARTITION BY property_name ORDER BY day RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT *, CASE WHEN mad IS NULL THEN 'unknown' WHEN ecpm - median_ecpm > 5 * mad THEN 'high'
               WHEN median_ecpm - ecpm > 5 * mad THEN 'low' ELSE 'normal' END AS anomaly
FROM judged

-- Runs of at least six quiet hours.
WITH grid AS (
    SELECT property_name,
           unnest(range(TIMESTAMP '2025-09-15 04:00:00', TIMESTAMP '2025-11-04 11:00:00', INTERVAL 1 HOUR)) AS slot
    FROM site_settings
), counts AS (
    SELECT property_name, slot, count(timestamp) AS n
    FROM grid LEFT JOIN (SELECT *, date_trunc('hour', timestamp) AS slot FROM client_events) USING (property_name, slot)
    GROUP BY ALL
), judged AS (
    SELECT *, avg(n) OVER same_hour AS norm, 5 * n * count(*) OVER same_hour < sum(n) OVER same_hour AS quiet
    FROM counts
    WINDOW same_hour AS (PARTITION BY property_name, hour(slot))
), runs AS (
    SELECT *, count(*) FILTER (NOT quiet) OVER (PARTITION BY property_name ORDER BY slot) AS run FROM judged
)
SELECT property_name, min(slot) AS outage_start, max(slot) + INTERVAL 1 HOUR AS outage_end, count(*)::INT AS hours,
       sum(n)::BIGINT AS events, sum(norm) AS expected_events
FROM runs
WHERE quiet
GROUP BY property_name, run
HAVING count(*) >= 6

-- Rows and revenue with and without repeated deliveries.
SELECT property_name, timestamp::DATE AS day, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_events,
       max(copies) AS max_copies, sum(earned * copies)::DOUBLE AS stored_revenue,
       sum(earned)::DOUBLE AS deduplicated_revenue
FROM (SELECT * EXCLUDE (received_at), count(*) AS copies FROM ${human_events} GROUP BY ALL)
GROUP BY ALL

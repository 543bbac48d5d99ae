-- Revenue by article age, and the half-life of views.
WITH aged AS (
    SELECT p.property_name, p.wp_post_id, wp_publish_date, type, earned,
           (epoch_us(timestamp) - epoch_us(wp_publish_date)) // 86400000000 AS age
    FROM post_metadata p
    LEFT JOIN ${human_events} e
        ON e.property_name = p.property_name AND e.wp_post_id = p.wp_post_id AND timestamp >= wp_publish_date
    WHERE wp_publish_date IS NOT NULL
)
SELECT property_name, wp_post_id, wp_publish_date,
       coalesce(sum(earned) FILTER (age < 1), 0)::DOUBLE AS revenue_1d,
       coalesce(sum(earned) FILTER (age < 7), 0)::DOUBLE AS revenue_7d,
       coalesce(sum(earned) FILTER (age < 28), 0)::DOUBLE AS revenue_28d,
       coalesce(sum(earned), 0)::DOUBLE AS revenue_total,
       count(*) FILTER (type = 'page_impression') AS page_views,
       ((list(age ORDER BY age) FILTER (type = 'page_impression'))[(page_views + 1) // 2] + 1)::INT
           AS half_life_days
FROM aged
GROUP BY 1, 2, 3

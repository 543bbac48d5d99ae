-- Ad revenue per post and day.
SELECT property_name, wp_post_id, day,
       sum(earned)::DOUBLE AS total_revenue
FROM ${countable_events}
GROUP BY property_name, wp_post_id, day

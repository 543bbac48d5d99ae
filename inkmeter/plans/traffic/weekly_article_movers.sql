-- The ten largest weekly gains and losses of each site.
WITH weeks AS (
    SELECT property_name, wp_post_id, count(*) FILTER (session_day >= DATE '2025-10-27') AS this_week,
           count(*) - this_week AS last_week, this_week - last_week AS delta
    FROM ${human_events}
    WHERE type = 'page_impression' AND wp_post_id <> 0
      AND session_day BETWEEN DATE '2025-10-20' AND DATE '2025-11-02'
    GROUP BY 1, 2
)
SELECT property_name, CASE WHEN delta > 0 THEN 'up' ELSE 'down' END AS direction,
       (row_number() OVER (PARTITION BY property_name, sign(delta) ORDER BY abs(delta) DESC, wp_post_id))::INT
           AS position,
       wp_post_id, article_title, this_week, last_week, delta
FROM weeks LEFT JOIN post_metadata USING (property_name, wp_post_id)
WHERE delta <> 0
QUALIFY position <= 10

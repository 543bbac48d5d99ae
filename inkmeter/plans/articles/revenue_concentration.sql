-- How unevenly a site's revenue is spread over its posts.
WITH posts AS (
    SELECT property_name, wp_post_id, round(sum(earned), 8) AS amount
    FROM ${human_events}
    WHERE wp_post_id <> 0
    GROUP BY ALL
    HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER richest AS place, sum(amount) OVER richest AS so_far,
           count(*) OVER site AS n, sum(amount) OVER site AS total
    FROM posts
    WINDOW site AS (PARTITION BY property_name),
           richest AS (PARTITION BY property_name ORDER BY amount DESC, wp_post_id)
)
SELECT property_name, n AS earning_posts, total::DOUBLE AS revenue, max(amount) / total AS top_post_share,
       sum(amount) FILTER (place <= ceil(n / 10)) / total AS top_decile_share,
       min(place) FILTER (5 * so_far >= 4 * total) AS posts_for_80_percent,
       sum(amount * (n + 1 - 2 * place)) / (n * total) AS gini
FROM ranked
GROUP BY property_name, n, total

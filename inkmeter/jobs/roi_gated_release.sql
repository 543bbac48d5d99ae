-- What a consumer reads after each of three release runs, of which the second has the null gate on.
WITH snapshots AS (
    SELECT * FROM ${roi_snapshots} WHERE run_date >= DATE '2025-11-02'
), tallies AS (
    SELECT run_date, count(*) AS counted,
           sum(22 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) + coalesce(isnan(sentiment)::INT, 0)) AS blanks
    FROM snapshots
    GROUP BY run_date
), runs AS (
    SELECT day::DATE AS run_date, coalesce(counted, 0) AS logged_rows,
           CASE WHEN day = DATE '2025-11-03' THEN coalesce(blanks, 0) END::BIGINT AS null_cells,
           CASE WHEN null_cells > 0 OR null_cells + logged_rows = 0 THEN 'blocked' ELSE 'published' END AS status
    FROM generate_series(DATE '2025-11-02', DATE '2025-11-04', INTERVAL 1 DAY) AS days(day)
    LEFT JOIN tallies ON tallies.run_date = day
), readings AS (
    SELECT *, max(run_date) FILTER (status = 'published') OVER (ORDER BY run_date) AS release_date FROM runs
)
SELECT r.run_date, status, logged_rows, null_cells, release_date,
       row_number() OVER (PARTITION BY r.run_date ORDER BY dt_event DESC, property_name, wp_post_id) AS position,
       property_name, wp_post_id, dt_event, total_revenue
FROM readings r JOIN snapshots s ON s.run_date = release_date

-- The log entry of a release run without the null gate.
SELECT DATE '2025-11-04' AS run_date, TIMESTAMP '2025-11-04 11:00:00' AS run_time, 'published' AS status,
       count(*) AS logged_rows, NULL::BIGINT AS null_cells, true AS passed
FROM ${roi_snapshots} snapshots
WHERE snapshots.run_date = DATE '2025-11-04'

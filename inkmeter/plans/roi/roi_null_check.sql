-- Null and NaN cells per column of the ROI table.
WITH filled AS (
    SELECT count(*) AS total_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (CASE WHEN NOT isnan(sentiment) THEN sentiment END AS sentiment) FROM ${content_roi})
)
SELECT column_name, total_rows, total_rows - cells AS null_cells, cells = total_rows AND cells > 0 AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE cells)

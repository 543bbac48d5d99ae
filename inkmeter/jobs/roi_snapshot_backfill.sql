-- The stored snapshots of the last seven runs.
SELECT * FROM ${roi_snapshots}

-- The live table equals the batch one.
SELECT * FROM ${content_roi}

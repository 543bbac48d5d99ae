-- The live table equals the batch merge.
SELECT * FROM ${post_metadata_upsert}

-- The non_empty verdict on the ROI table.
SELECT * EXCLUDE (exported_rows) FROM ${validated_roi_export} WHERE check_name = 'non_empty'

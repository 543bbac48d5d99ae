-- Events of the ROI sites.
SELECT * FROM client_events WHERE property_name IN (SELECT property_name FROM site_settings WHERE in_roi)

-- The rate of each site in the events.
SELECT DISTINCT property_name, coalesce(s.blended_ecpm, 0) AS "blended_eCPM"
FROM client_events LEFT JOIN site_settings s USING (property_name)

-- Site names as headings print them.
SELECT DISTINCT property_name, upper(property_name[1:1]) || lower(property_name[2:]) AS label
FROM client_events

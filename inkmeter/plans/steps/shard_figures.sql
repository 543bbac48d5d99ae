-- The engagement figures of each site and day.
WITH period AS (
    SELECT * REPLACE ({site: property_name, day: event_date} AS property_name) FROM ${analytics_params_flatten}
)
SELECT figures.property_name.site AS property_name, figures.property_name.day AS event_date,
       * EXCLUDE (property_name)
FROM ${engagement_figures} figures

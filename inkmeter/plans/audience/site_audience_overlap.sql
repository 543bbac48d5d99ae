-- Readers shared by each pair of configured sites.
WITH audience AS (
    SELECT DISTINCT property_name AS site, user_id FROM ${human_events} WHERE has_reader
), pairs AS (
    SELECT a.property_name AS site_a, b.property_name AS site_b,
           (SELECT count(*) FROM audience WHERE site = a.property_name) AS users_a,
           (SELECT count(*) FROM audience WHERE site = b.property_name) AS users_b,
           (SELECT count(*) FROM audience x JOIN audience y USING (user_id)
            WHERE x.site = a.property_name AND y.site = b.property_name) AS shared_users
    FROM site_settings a JOIN site_settings b ON a.property_name < b.property_name
)
SELECT *, shared_users / nullif(users_a + users_b - shared_users, 0) AS jaccard
FROM pairs

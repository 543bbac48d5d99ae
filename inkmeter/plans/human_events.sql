-- Tracker events of people, with the derived values that many analyses share.
SELECT *,
       CASE WHEN type IN ('ad_impression', 'ad_click') THEN coalesce(revenue, 0) ELSE 0 END::DECIMAL(28, 12)
           AS earned,
       regexp_matches(user_id, '[^0]') AS has_reader,
       timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'America/Toronto' AS local_time,
       (session_start AT TIME ZONE 'UTC' AT TIME ZONE 'America/Toronto')::DATE AS session_day
FROM client_events
WHERE NOT is_bot

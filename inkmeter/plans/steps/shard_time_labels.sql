-- Engaged time per session as minutes and seconds.
SELECT * EXCLUDE (seconds),
       printf('%d:%02d', floor(seconds / 60)::BIGINT, (seconds % 60 + 60) % 60) AS avg_engagement_time
FROM (SELECT *, floor(avg_engagement_time_per_session_sec)::BIGINT AS seconds FROM ${shard_time_per_session})

-- Typed values of each revision.
WITH typed AS (
    SELECT DISTINCT revision_id, property_name, wp_post_id,
           trim(wp_publish_date, ' ') AS published, trim(lexeme_count, ' ') AS size, trim(sentiment, ' ') AS mood,
           CASE WHEN regexp_full_match(published, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND published NOT LIKE '0000%' THEN try_cast(published AS TIMESTAMP) END AS as_time,
           CASE WHEN regexp_full_match(size, '\d+') THEN try_cast(size AS UINTEGER) END AS as_count,
           CASE WHEN regexp_full_match(mood, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(mood AS FLOAT)) THEN try_cast(mood AS FLOAT) END AS as_float
    FROM post_revisions
)
SELECT revision_id, property_name, wp_post_id, as_time AS wp_publish_date, as_count::BIGINT AS lexeme_count,
       as_float AS sentiment,
       (published IS NOT NULL AND as_time IS NULL)::INT + (size IS NOT NULL AND as_count IS NULL)::INT
           + (mood IS NOT NULL AND as_float IS NULL)::INT AS bad_values
FROM typed

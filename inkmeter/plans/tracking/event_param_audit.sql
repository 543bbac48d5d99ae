-- Use of each parameter key per event name.
WITH numbered AS (
    SELECT *, row_number() OVER () AS event_number, count(*) OVER (PARTITION BY event_name) AS of_name
    FROM analytics_events
), per_event AS (
    SELECT event_name, of_name, event_number, entry.key AS param_key, count(*) AS entries,
           count(entry.value.int_value) AS numbers, count(entry.value.string_value) AS texts,
           count(*) FILTER (entry.value.int_value IS NULL AND entry.value.string_value IS NULL) AS blanks
    FROM (SELECT *, unnest(event_params) AS entry FROM numbered)
    WHERE entry.key IS NOT NULL
    GROUP BY ALL
)
SELECT event_name, param_key, count(*) AS events_with_key, count(*) FILTER (entries > 1) AS events_repeating,
       count(*) / max(of_name) AS coverage, sum(numbers)::BIGINT AS int_entries,
       sum(texts)::BIGINT AS string_entries, sum(blanks)::BIGINT AS blank_entries
FROM per_event
GROUP BY ALL

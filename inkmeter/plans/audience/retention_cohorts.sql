-- Returning readers and their revenue by first week.
WITH weeks AS (
    SELECT property_name, user_id, earned, date_trunc('week', local_time)::DATE AS week,
           min(date_trunc('week', local_time)::DATE) OVER (PARTITION BY property_name, user_id) AS cohort_week
    FROM ${human_events}
    WHERE has_reader
), sizes AS (
    SELECT property_name, cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL
), cells AS (
    SELECT property_name, cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
           count(DISTINCT user_id) AS active_users, sum(earned) AS income
    FROM weeks
    GROUP BY ALL
)
SELECT property_name, cohort_week, week_offset, cohort_users, active_users, active_users / cohort_users AS retention,
       income::DOUBLE AS revenue,
       (sum(income) OVER (PARTITION BY property_name, cohort_week ORDER BY week_offset))::DOUBLE / cohort_users
           AS cumulative_revenue_per_user
FROM cells JOIN sizes USING (property_name, cohort_week)

-- Weekly pages per session under both rounding rules.
SELECT *, round(100 * page_views / nullif(sessions, 0)) / 100 AS pps_half_up,
       round_even(100 * page_views / nullif(sessions, 0), 0) / 100 AS pps_half_even
FROM ${weekly_traffic}

-- Engagement per site in the report week.
WITH period AS (
    SELECT * FROM ${analytics_params_flatten} WHERE event_date BETWEEN DATE '2025-10-27' AND DATE '2025-11-02'
)
SELECT * FROM ${engagement_figures}

-- Realized against agreed rates, per site and week.
WITH weeks AS (
    SELECT property_name, date_trunc('week', timestamp)::DATE AS week_start, count(*) AS impressions,
           count(*) FILTER (revenue > 0) AS paid, coalesce(sum(earned) FILTER (revenue > 0), 0)::DOUBLE AS income
    FROM ${human_events}
    WHERE type = 'ad_impression'
    GROUP BY ALL
)
SELECT property_name, week_start, impressions, paid AS paid_impressions, paid / impressions AS fill_rate,
       income AS paid_revenue, 1000 * income / nullif(paid, 0) AS realized_ecpm,
       coalesce(blended_ecpm, 0) AS card_ecpm, paid * card_ecpm / 1000 AS card_revenue,
       income / nullif(card_revenue, 0) AS realized_to_card
FROM weeks LEFT JOIN site_settings USING (property_name)

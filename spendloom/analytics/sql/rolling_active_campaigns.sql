-- Distinct campaigns in trailing windows.
-- uses: campaign_days
WITH days AS (SELECT DISTINCT platform, spend_date AS date_day FROM campaign_days),
active AS (
    SELECT *, min(spend_date) OVER (PARTITION BY platform, campaign_id) AS first_day
    FROM campaign_days
)
SELECT days.platform, date_day,
       count(DISTINCT campaign_id) FILTER (first_day = date_day) AS new_campaigns,
       count(DISTINCT campaign_id) FILTER (spend_date = date_day) AS active_1d,
       count(DISTINCT campaign_id) FILTER (spend_date > date_day - 7) AS active_7d,
       count(DISTINCT campaign_id) AS active_28d
FROM days
JOIN active ON active.platform = days.platform AND spend_date BETWEEN date_day - 27 AND date_day
GROUP BY ALL

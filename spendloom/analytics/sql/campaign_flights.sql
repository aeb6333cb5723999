-- Runs of consecutive spending days.
-- uses: campaign_days
WITH pauses AS (
    SELECT *, spend_date - lag(spend_date) OVER (PARTITION BY platform, campaign_id
                                                 ORDER BY spend_date) - 1 AS pause
    FROM campaign_days
    WHERE spend_usd > 0
),
numbered AS (
    SELECT *, sum(if(pause = 0, 0, 1)) OVER (PARTITION BY platform, campaign_id
                                             ORDER BY spend_date) AS flight
    FROM pauses
)
SELECT platform, campaign_id, flight::INTEGER AS flight_no, min(spend_date) AS first_day,
       max(spend_date) AS last_day, count(*)::INTEGER AS day_count,
       sum(spend_usd)::DECIMAL(18, 2) AS spend_usd, sum(clicks)::BIGINT AS clicks,
       nullif(max(pause), 0)::INTEGER AS pause_days
FROM numbered
GROUP BY ALL

-- Days far above or below the median of the 28 days before.
-- uses: campaign_days
SELECT platform, campaign_id, spend_date, spend_usd,
       (count(*) OVER baseline)::INTEGER AS baseline_days,
       median(spend_usd::DECIMAL(19, 3)) OVER baseline AS median_usd,
       if(spend_usd > median_usd, 'spike', 'drop') AS anomaly
FROM campaign_days
WINDOW baseline AS (PARTITION BY platform, campaign_id ORDER BY spend_date
                    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_days >= 7 AND median_usd > 0
    AND (spend_usd > 3 * median_usd OR 3 * spend_usd < median_usd)

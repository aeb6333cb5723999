-- The campaigns and days to forecast, with the baseline and the actual spend.
-- uses: campaign_days
WITH running AS (
    SELECT platform, campaign_id, avg(spend_usd) AS baseline_usd,
           DATE '2025-03-18' + unnest(range(14))::INTEGER AS date_day
    FROM campaign_days
    WHERE spend_usd > 0 AND spend_date BETWEEN DATE '2025-02-18' AND DATE '2025-03-17'
    GROUP BY platform, campaign_id
    HAVING count(*) >= 14
)
SELECT platform, campaign_id, date_day, baseline_usd, spend_usd AS actual_usd
FROM running
LEFT JOIN (SELECT *, spend_date AS date_day FROM campaign_days WHERE spend_usd > 0)
    USING (platform, campaign_id, date_day)

-- The totals of each campaign and calendar day.
-- uses: dated_spend
SELECT platform, campaign_id, spend_date, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(spend_usd)::DECIMAL(18, 2) AS spend_usd
FROM dated_spend
WHERE campaign_id IS NOT NULL
GROUP BY ALL

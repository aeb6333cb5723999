-- Each platform's ten highest-spending campaigns per month.
-- uses: campaign_days, dim_campaign_latest
WITH months AS (
    SELECT platform, date_trunc('month', spend_date)::DATE AS month_start, campaign_id,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(spend_usd)::DECIMAL(18, 2) AS spend_usd
    FROM campaign_days
    GROUP BY ALL
)
SELECT platform, month_start,
       (row_number() OVER (PARTITION BY platform, month_start
                           ORDER BY spend_usd DESC, campaign_id))::INTEGER AS spend_rank,
       campaign_id, campaign_name, impressions, clicks, spend_usd,
       if(impressions > 0, clicks / impressions, 0) AS ctr,
       if(clicks > 0, spend_usd::DOUBLE / clicks, 0) AS cpc_usd
FROM months JOIN dim_campaign_latest USING (platform, campaign_id)
QUALIFY spend_rank <= 10

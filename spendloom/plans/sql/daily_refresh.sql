-- The channel mart of every tenant that passes the gate.
-- uses: daily_refresh_gate, delivered_spend, dim_date
WITH days AS (
    SELECT tenant, spend_date AS date_key, platform, count(*) AS active_campaigns,
           sum(impressions) AS shown, sum(clicks) AS clicked, sum(spend_usd) AS spent
    FROM delivered_spend JOIN daily_refresh_gate USING (tenant)
    WHERE is_latest AND table_name = 'agg_channel_performance' AND status = 'passed'
    GROUP BY ALL
)
SELECT tenant, date_day, year, quarter, month, iso_week, is_weekend, platform, channel_name,
       channel_group, active_campaigns, shown::BIGINT AS total_impressions,
       clicked::BIGINT AS total_clicks, spent::DECIMAL(14, 2) AS total_spend_usd,
       TRY_CAST(if(shown > 0, (clicked * 1000000 + sign(clicked) * (shown // 2)) // shown, 0)
                * 0.000001 AS DECIMAL(10, 6)) AS ctr,
       TRY_CAST(if(clicked > 0, ((spent * 10000)::HUGEINT + clicked // 2) // clicked, 0)
                * 0.0001 AS DECIMAL(10, 4)) AS cpc_usd
FROM days JOIN dim_date USING (date_key) LEFT JOIN channel_mapping USING (platform)

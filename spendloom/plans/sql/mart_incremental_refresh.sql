-- The daily channel mart with the latest load behind each row.
-- uses: spend_rows, dim_date
WITH days AS (
    SELECT spend_date AS date_key, platform, count(DISTINCT [campaign_id]) AS active_campaigns,
           sum(impressions) AS shown, sum(clicks) AS clicked,
           TRY_CAST(sum(spend_usd) AS DECIMAL(14, 2)) AS spent, max(_loaded_at) AS last_loaded_at
    FROM spend_rows
    GROUP BY ALL
)
SELECT date_day, year, quarter, month, iso_week, is_weekend, platform, channel_name, channel_group,
       active_campaigns, shown::BIGINT AS total_impressions, clicked::BIGINT AS total_clicks,
       spent AS total_spend_usd,
       TRY_CAST(if(shown > 0, (clicked * 1000000 + sign(clicked) * (shown // 2)) // shown, 0)
                * 0.000001 AS DECIMAL(10, 6)) AS ctr,
       TRY_CAST(if(clicked > 0, ((spent::DECIMAL(38, 2) * 10000)::HUGEINT
                                 + sign(spent) * (clicked // 2)) // clicked, 0)
                * 0.0001 AS DECIMAL(10, 4)) AS cpc_usd,
       last_loaded_at
FROM days JOIN dim_date USING (date_key) LEFT JOIN channel_mapping USING (platform)

-- Channel performance per month, quarter, year and all time.
-- uses: dated_spend
WITH periods AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'total']) AS period_type,
           unnest([strftime(spend_date, '%Y-%m'), year(spend_date) || '-Q' || quarter(spend_date),
                   year(spend_date)::VARCHAR, 'all']) AS period_label
    FROM dated_spend
)
SELECT period_type, period_label, coalesce(p.platform, 'all') AS platform,
       count(DISTINCT (p.platform, campaign_id)) AS active_campaigns,
       sum(p.impressions)::BIGINT AS impressions, sum(p.clicks)::BIGINT AS clicks,
       sum(p.spend_usd)::DECIMAL(18, 2) AS spend_usd,
       if(sum(p.impressions) > 0, sum(p.clicks) / sum(p.impressions), 0) AS ctr,
       if(sum(p.clicks) > 0, sum(p.spend_usd)::DOUBLE / sum(p.clicks), 0) AS cpc_usd
FROM periods AS p
GROUP BY period_type, period_label, ROLLUP (p.platform)

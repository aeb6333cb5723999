-- Performance per platform and day of the week.
-- uses: dated_spend, dim_date
SELECT platform, day_of_week, is_weekend, count(DISTINCT spend_date) AS day_count,
       sum(s.impressions)::BIGINT AS impressions, sum(s.clicks)::BIGINT AS clicks,
       sum(s.spend_usd)::DECIMAL(18, 2) AS spend_usd,
       if(sum(s.impressions) > 0, sum(s.clicks) / sum(s.impressions), 0) AS ctr,
       if(sum(s.clicks) > 0, sum(s.spend_usd)::DOUBLE / sum(s.clicks), 0) AS cpc_usd
FROM dated_spend AS s JOIN dim_date ON date_key = spend_date
GROUP BY platform, day_of_week, is_weekend

-- Trailing sums and ratios per campaign and day.
-- uses: campaign_days
SELECT platform, campaign_id, spend_date, spend_usd,
       (sum(spend_usd) OVER last_7)::DECIMAL(18, 2) AS spend_7d_usd,
       (sum(spend_usd) OVER last_28)::DECIMAL(18, 2) AS spend_28d_usd,
       (sum(spend_usd) OVER this_month)::DECIMAL(18, 2) AS spend_mtd_usd,
       if(sum(impressions) OVER last_28 > 0,
          sum(clicks) OVER last_28 / sum(impressions) OVER last_28, 0) AS ctr_28d,
       if(sum(clicks) OVER last_28 > 0,
          (sum(spend_usd) OVER last_28)::DOUBLE / sum(clicks) OVER last_28, 0) AS cpc_28d_usd
FROM campaign_days
WINDOW last_7 AS (PARTITION BY platform, campaign_id ORDER BY spend_date
                  RANGE INTERVAL 6 DAY PRECEDING),
       last_28 AS (PARTITION BY platform, campaign_id ORDER BY spend_date
                   RANGE INTERVAL 27 DAY PRECEDING),
       this_month AS (PARTITION BY platform, campaign_id, date_trunc('month', spend_date)
                      ORDER BY spend_date)

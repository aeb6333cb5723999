-- The campaign days whose click rate is predicted, with the actual rate and the baseline.
-- uses: campaign_days
SELECT platform, campaign_id, spend_date, clicks / impressions AS actual_ctr,
       coalesce(sum(clicks) FILTER (spend_date < DATE '2025-03-18') OVER peers
                / sum(impressions) FILTER (spend_date < DATE '2025-03-18') OVER peers, 0)
           AS baseline_ctr
FROM campaign_days
WHERE impressions > 0 AND clicks BETWEEN 0 AND impressions
WINDOW peers AS (PARTITION BY platform)
QUALIFY spend_date >= DATE '2025-03-18'

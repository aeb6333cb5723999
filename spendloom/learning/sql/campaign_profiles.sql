-- The traits by which campaigns are segmented.
-- uses: campaign_days
SELECT platform, campaign_id, sum(clicks) / sum(impressions) AS ctr,
       sum(spend_usd)::DOUBLE * 1000 / sum(impressions) AS cpm_usd,
       sum(if(isodow(spend_date) > 5, spend_usd, 0))::DOUBLE / sum(spend_usd)::DOUBLE
           AS weekend_share
FROM campaign_days
WHERE spend_usd > 0
GROUP BY platform, campaign_id
HAVING count(*) >= 14 AND sum(clicks) > 0 AND sum(impressions) > 0

-- The least-squares line of log clicks on log spend per campaign.
-- uses: campaign_days
SELECT platform, campaign_id, count(*) AS day_count,
       regr_slope(ln(clicks), ln(spend_usd)) AS elasticity,
       exp(regr_intercept(ln(clicks), ln(spend_usd)) + elasticity * ln(avg(spend_usd)))
           AS clicks_at_mean_spend,
       regr_r2(ln(clicks), ln(spend_usd)) AS r_squared
FROM campaign_days
WHERE spend_usd > 0 AND clicks > 0
GROUP BY platform, campaign_id
HAVING day_count >= 14 AND count(DISTINCT spend_usd) > 1 AND count(DISTINCT clicks) > 1

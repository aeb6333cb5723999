-- Campaign days that differ between consecutive ad deliveries.
-- uses: delivered_spend
WITH pairs AS (
    SELECT tenant, feed AS platform, delivered_at,
           lag(delivered_at) OVER (PARTITION BY tenant, feed ORDER BY delivered_at) AS previous_at
    FROM (SELECT DISTINCT tenant, feed, delivered_at FROM landing_lines)
    QUALIFY previous_at IS NOT NULL
),
sums AS (
    SELECT tenant, platform, delivered_at AS sent_at, campaign_id, spend_date,
           sum(impressions) AS shown, sum(clicks) AS clicked, sum(spend_usd) AS spent
    FROM delivered_spend
    WHERE convertible AND campaign_id IS NOT NULL AND spend_date IS NOT NULL
    GROUP BY ALL
),
sides AS (SELECT * FROM pairs JOIN sums USING (tenant, platform))
SELECT tenant, platform, delivered_at, campaign_id, spend_date,
       CASE WHEN earlier.sent_at IS NULL THEN 'added' WHEN later.sent_at IS NULL THEN 'removed'
            ELSE 'restated' END AS change_type,
       (coalesce(later.shown, 0) - coalesce(earlier.shown, 0))::BIGINT AS impressions_delta,
       (coalesce(later.clicked, 0) - coalesce(earlier.clicked, 0))::BIGINT AS clicks_delta,
       (coalesce(later.spent, 0) - coalesce(earlier.spent, 0))::DECIMAL(18, 2) AS spend_delta_usd
FROM (SELECT * FROM sides WHERE sent_at = delivered_at) AS later
FULL JOIN (SELECT * FROM sides WHERE sent_at = previous_at) AS earlier
    USING (tenant, platform, delivered_at, campaign_id, spend_date)
WHERE change_type <> 'restated' OR impressions_delta <> 0 OR clicks_delta <> 0
   OR spend_delta_usd <> 0

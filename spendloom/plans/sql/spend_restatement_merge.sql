-- Each campaign day as its latest load reported it.
-- uses: spend_rows
SELECT platform, campaign_id, spend_date, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(spend_usd), 0)::DECIMAL(18, 2) AS spend_usd, count(*) AS line_count,
       count(*) OVER loads AS load_count, _loaded_at
FROM spend_rows
WHERE campaign_id IS NOT NULL AND spend_date IS NOT NULL
GROUP BY platform, campaign_id, spend_date, _loaded_at
WINDOW loads AS (PARTITION BY platform, campaign_id, spend_date)
QUALIFY _loaded_at = max(_loaded_at) OVER loads

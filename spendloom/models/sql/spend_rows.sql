-- The convertible ad rows with their load stamp.
-- uses: ad_rows
SELECT campaign_id, campaign_name, spend_date, impressions::INTEGER AS impressions,
       clicks::INTEGER AS clicks, spend_usd::DECIMAL(12, 2) AS spend_usd, platform, _loaded_at,
       raw_amount
FROM ad_rows
WHERE convertible

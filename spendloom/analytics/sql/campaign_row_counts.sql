-- The exact counts that the frequent-items sketch estimates.
-- uses: ad_rows
SELECT platform, campaign_id, (sum(count(*)) OVER (PARTITION BY platform))::BIGINT AS feed_rows,
       count(*) AS row_count
FROM ad_rows
WHERE campaign_id IS NOT NULL
GROUP BY platform, campaign_id

-- Every day from a campaign's first to its last.
-- uses: campaign_days
WITH days AS (
    SELECT platform, campaign_id,
           unnest(generate_series(min(spend_date), max(spend_date), INTERVAL 1 DAY))::DATE
               AS date_day
    FROM campaign_days
    GROUP BY platform, campaign_id
)
SELECT platform, campaign_id, date_day, spend_date IS NOT NULL AS reported,
       coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(spend_usd, 0)::DECIMAL(18, 2) AS spend_usd,
       max(spend_date) OVER (PARTITION BY platform, campaign_id ORDER BY date_day)
           AS last_reported_day
FROM days
LEFT JOIN (SELECT *, spend_date AS date_day FROM campaign_days)
    USING (platform, campaign_id, date_day)

-- Monthly spend, split into that of each campaign day's last load and that of earlier ones.
-- uses: dated_spend
WITH marked AS (
    SELECT *, _loaded_at < max(_loaded_at) OVER (PARTITION BY platform, campaign_id, spend_date)
                  AS superseded
    FROM dated_spend
    WHERE campaign_id IS NOT NULL
)
SELECT platform, date_trunc('month', spend_date)::DATE AS month_start,
       count(DISTINCT (campaign_id, spend_date)) AS campaign_days,
       count(DISTINCT (campaign_id, spend_date)) FILTER (superseded) AS restated_days,
       sum(spend_usd)::DECIMAL(18, 2) AS reported_spend_usd,
       sum(if(superseded, 0, spend_usd))::DECIMAL(18, 2) AS final_spend_usd,
       sum(if(superseded, spend_usd, 0))::DECIMAL(18, 2) AS superseded_spend_usd
FROM marked
GROUP BY platform, month_start

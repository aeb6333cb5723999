-- The spend rows with the fact's keys and exactly rounded ratios.
-- uses: spend_rows
WITH parts AS (
    SELECT *,
           platform || '-' || coalesce(campaign_id, '_dbt_utils_surrogate_key_null_') AS campaign,
           coalesce(spend_date::VARCHAR, '_dbt_utils_surrogate_key_null_') AS day,
           (spend_usd::DECIMAL(38, 2) * 10000)::HUGEINT AS scaled_spend,
           clicks::HUGEINT * 1000000 AS scaled_clicks
    FROM spend_rows
)
SELECT md5(campaign || '-' || day) AS spend_key, md5(campaign) AS campaign_key,
       spend_date AS date_key, platform, impressions, clicks, spend_usd,
       TRY_CAST(if(clicks > 0, (scaled_spend + sign(scaled_spend) * (clicks // 2)) // clicks, 0)
                * 0.0001 AS DECIMAL(10, 4)) AS cpc_usd,
       TRY_CAST(if(impressions > 0,
                   (scaled_clicks + sign(clicks) * (impressions // 2)) // impressions, 0)
                * 0.000001 AS DECIMAL(10, 6)) AS ctr,
       _loaded_at, campaign_id, campaign_name, raw_amount
FROM parts

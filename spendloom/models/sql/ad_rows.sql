-- Every raw ad row under the common names, and which of its values fail conversion.
WITH stacked AS (
    SELECT 'meta' AS platform, campaign_id, campaign_name, date AS raw_date, impressions, clicks,
           spend_cents::DOUBLE AS raw_amount,
           TRY_CAST(spend_cents::DECIMAL(19, 0) * 0.01 AS DECIMAL(12, 2)) AS spend_usd, _loaded_at
    FROM meta_ads_spend
    UNION ALL
    SELECT 'google', ad_group_id, ad_group_name, report_date, imps, clks, cost_usd,
           CASE WHEN abs(cost_usd) < 0.001 THEN 0
                ELSE TRY_CAST(cost_usd::VARCHAR AS DECIMAL(12, 2)) END, _loaded_at
    FROM google_ads_spend
)
SELECT *,
       CASE WHEN regexp_full_match(raw_date, '\d{4}-\d\d-\d\d') AND raw_date >= '0001'
            THEN TRY_CAST(raw_date AS DATE) END AS spend_date,
       raw_date IS NOT NULL AND spend_date IS NULL AS bad_date,
       impressions IS NOT NULL AND TRY_CAST(impressions AS INTEGER) IS NULL AS bad_impressions,
       clicks IS NOT NULL AND TRY_CAST(clicks AS INTEGER) IS NULL AS bad_clicks,
       raw_amount IS NOT NULL AND spend_usd IS NULL AS bad_amount,
       NOT (bad_date OR bad_impressions OR bad_clicks OR bad_amount) AS convertible
FROM stacked

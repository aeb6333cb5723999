-- Every raw value that fails conversion.
-- uses: ad_rows, customer_rows
SELECT platform || '_ads_spend' AS table_name,
       if(platform = 'meta', 'date', 'report_date') AS column_name, campaign_id AS record_id,
       _loaded_at, raw_date AS bad_text, NULL::DOUBLE AS bad_number
FROM ad_rows WHERE bad_date
UNION ALL
SELECT platform || '_ads_spend', if(platform = 'meta', 'impressions', 'imps'), campaign_id,
       _loaded_at, NULL, impressions
FROM ad_rows WHERE bad_impressions
UNION ALL
SELECT platform || '_ads_spend', if(platform = 'meta', 'clicks', 'clks'), campaign_id,
       _loaded_at, NULL, clicks
FROM ad_rows WHERE bad_clicks
UNION ALL
SELECT platform || '_ads_spend', if(platform = 'meta', 'spend_cents', 'cost_usd'), campaign_id,
       _loaded_at, NULL, raw_amount
FROM ad_rows WHERE bad_amount
UNION ALL
SELECT 'customer_snapshots', 'signup_date', customer_id::VARCHAR, _loaded_at, signup_date, NULL
FROM customer_rows WHERE NOT convertible

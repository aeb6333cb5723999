-- The checks that each tenant's latest deliveries would fail if no table were skipped.
-- uses: load_meta_ads, load_google_ads, load_customers, delivered_spend, delivered_customers
-- uses: csv_records, dim_date
WITH spend AS (SELECT * FROM delivered_spend WHERE is_latest AND convertible),
accounts AS (SELECT * FROM delivered_customers WHERE is_latest AND convertible),
feeds AS (
    SELECT DISTINCT tenant, unnest(['meta', 'google', 'customers']) AS feed,
           unnest(['meta_ads_spend', 'google_ads_spend', 'customers']) AS raw_table
    FROM landing_lines
),
faults(tenant, label) AS (
    SELECT tenant, raw_table || ' * delivered'
    FROM feeds ANTI JOIN landing_lines USING (tenant, feed)
    UNION ALL
    SELECT tenant, raw_table || ' * no_rejected_lines'
    FROM csv_records JOIN feeds USING (tenant, feed)
    WHERE is_latest AND reason IS NOT NULL
    UNION ALL
    SELECT tenant, 'meta_ads_spend ' || unnest([
        if(campaign_id IS NULL, 'campaign_id', NULL), if(date IS NULL, 'date', NULL),
        if(spend_cents IS NULL, 'spend_cents', NULL)]) || ' not_null'
    FROM load_meta_ads
    UNION ALL
    SELECT tenant, 'google_ads_spend ' || unnest([
        if(ad_group_id IS NULL, 'ad_group_id', NULL),
        if(report_date IS NULL, 'report_date', NULL)]) || ' not_null'
    FROM load_google_ads
    UNION ALL
    SELECT tenant, 'customers customer_id not_null' FROM load_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT tenant, 'stg_spend * convertible'
    FROM delivered_spend
    WHERE is_latest AND NOT convertible
    UNION ALL
    SELECT tenant, unnest([
        if(spend_usd IS NULL, 'stg_spend spend_usd not_null', NULL),
        if(impressions IS NULL, 'stg_spend impressions not_null', NULL),
        if(clicks IS NULL, 'stg_spend clicks not_null', NULL),
        if(spend_usd < 0, 'fct_daily_spend spend_usd expression_is_true', NULL),
        if(spend_usd < 0, 'fct_daily_spend spend_usd non_negative', NULL),
        if(date_key IS NULL, 'fct_daily_spend date_key relationships', NULL)])
    FROM spend LEFT JOIN dim_date ON date_key = spend_date
    UNION ALL
    SELECT tenant, 'stg_customers * convertible'
    FROM delivered_customers
    WHERE is_latest AND NOT convertible
    UNION ALL
    SELECT tenant, 'stg_customers ' || unnest([
        if(email IS NULL, 'email not_null', NULL),
        if(plan_tier IS NULL, 'plan_tier not_null', NULL),
        if(plan_tier NOT IN ('free', 'starter', 'growth', 'enterprise'),
           'plan_tier accepted_values', NULL)])
    FROM accounts
    UNION ALL
    SELECT tenant, 'stg_customers customer_id unique'
    FROM accounts GROUP BY tenant, customer_id HAVING count(*) > 1
    UNION ALL
    SELECT tenant, 'dim_campaign campaign_key unique'
    FROM spend GROUP BY tenant, platform, campaign_id HAVING count(DISTINCT [campaign_name]) > 1
    UNION ALL
    SELECT tenant, 'fct_daily_spend spend_key unique'
    FROM spend GROUP BY tenant, platform, campaign_id, spend_date HAVING count(*) > 1
    UNION ALL
    SELECT tenant, 'agg_channel_performance total_spend_usd not_null'
    FROM spend GROUP BY tenant, platform, spend_date HAVING sum(spend_usd) >= 1000000000000
)
SELECT tenant, split_part(label, ' ', 1) AS table_name, split_part(label, ' ', 2) AS column_name,
       split_part(label, ' ', 3) AS check_name, count(*) AS failures
FROM faults
WHERE label IS NOT NULL
GROUP BY ALL

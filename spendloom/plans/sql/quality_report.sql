-- The failures of all 36 checks. Each column below is named "<table> <column> <check>".
-- uses: stg_spend, stg_customers, dim_campaign, dim_date, fct_daily_spend
-- uses: agg_channel_performance, dq_duplicate_keys
WITH counts AS (
    UNPIVOT (
        SELECT count(*) - count(campaign_id) AS "meta_ads_spend campaign_id not_null",
               count(*) - count(date) AS "meta_ads_spend date not_null",
               count(*) - count(spend_cents) AS "meta_ads_spend spend_cents not_null"
        FROM meta_ads_spend
        UNION ALL BY NAME
        SELECT count(*) - count(ad_group_id) AS "google_ads_spend ad_group_id not_null",
               count(*) - count(report_date) AS "google_ads_spend report_date not_null"
        FROM google_ads_spend
        UNION ALL BY NAME
        SELECT count(*) - count(customer_id) AS "customers customer_id not_null"
        FROM customer_snapshots
        WHERE run_ts = (SELECT max(run_ts) FROM customer_snapshots)
        UNION ALL BY NAME
        SELECT count(*) - count(campaign_id) AS "stg_spend campaign_id not_null",
               count(*) - count(spend_date) AS "stg_spend spend_date not_null",
               count(*) - count(platform) AS "stg_spend platform not_null",
               count(*) - count(spend_usd) AS "stg_spend spend_usd not_null",
               count(*) - count(impressions) AS "stg_spend impressions not_null",
               count(*) - count(clicks) AS "stg_spend clicks not_null",
               count(*) FILTER (platform NOT IN ('meta', 'google'))
                   AS "stg_spend platform accepted_values"
        FROM stg_spend
        UNION ALL BY NAME
        SELECT count(*) - count(customer_id) AS "stg_customers customer_id not_null",
               count(*) - count(email) AS "stg_customers email not_null",
               count(*) - count(plan_tier) AS "stg_customers plan_tier not_null",
               count(*) FILTER (plan_tier NOT IN ('free', 'starter', 'growth', 'enterprise'))
                   AS "stg_customers plan_tier accepted_values"
        FROM stg_customers
        UNION ALL BY NAME
        SELECT count(*) - count(campaign_key) AS "dim_campaign campaign_key not_null",
               count(*) - count(campaign_id) AS "dim_campaign campaign_id not_null",
               count(*) - count(platform) AS "dim_campaign platform not_null"
        FROM dim_campaign
        UNION ALL BY NAME
        SELECT count(*) - count(date_key) AS "dim_date date_key not_null" FROM dim_date
        UNION ALL BY NAME
        SELECT count(*) - count(spend_key) AS "fct_daily_spend spend_key not_null",
               count(*) - count(campaign_key) AS "fct_daily_spend campaign_key not_null",
               count(*) - count(date_key) AS "fct_daily_spend date_key not_null",
               count(*) - count(spend_usd) AS "fct_daily_spend spend_usd not_null",
               count(*) FILTER (campaign_key NOT IN (SELECT campaign_key FROM dim_campaign))
                   AS "fct_daily_spend campaign_key relationships",
               count(*) FILTER (date_key NOT IN (SELECT date_key FROM dim_date))
                   AS "fct_daily_spend date_key relationships",
               count(*) FILTER (spend_usd < 0) AS "fct_daily_spend spend_usd expression_is_true",
               count(*) FILTER (spend_usd < 0) AS "fct_daily_spend spend_usd non_negative"
        FROM fct_daily_spend
        UNION ALL BY NAME
        SELECT count(*) - count(date_day) AS "agg_channel_performance date_day not_null",
               count(*) - count(platform) AS "agg_channel_performance platform not_null",
               count(*) - count(total_spend_usd)
                   AS "agg_channel_performance total_spend_usd not_null"
        FROM agg_channel_performance
        UNION ALL BY NAME
        SELECT count(*) FILTER (table_name = 'stg_customers') AS "stg_customers customer_id unique",
               count(*) FILTER (table_name = 'dim_campaign') AS "dim_campaign campaign_key unique",
               count(*) FILTER (table_name = 'dim_date') AS "dim_date date_key unique",
               count(*) FILTER (table_name = 'fct_daily_spend')
                   AS "fct_daily_spend spend_key unique"
        FROM dq_duplicate_keys
    ) ON COLUMNS(*) INTO NAME label VALUE failures
)
SELECT split_part(label, ' ', 1) AS table_name, split_part(label, ' ', 2) AS column_name,
       split_part(label, ' ', 3) AS check_name, failures, if(failures = 0, 'pass', 'fail') AS status
FROM counts

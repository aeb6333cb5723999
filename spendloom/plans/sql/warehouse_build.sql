-- The rows, keys and spend of the seven built tables.
-- uses: stg_spend, stg_customers, snap_customers, dim_campaign, dim_date
-- uses: fct_daily_spend, agg_channel_performance
SELECT table_name, row_count, key_count, spend_usd::DECIMAL(18, 2) AS spend_usd
FROM (
    SELECT 'stg_spend', count(*), NULL::BIGINT, coalesce(sum(spend_usd), 0) FROM stg_spend
    UNION ALL
    SELECT 'stg_customers', count(*), count(DISTINCT customer_id), NULL FROM stg_customers
    UNION ALL
    SELECT 'snap_customers', count(*), count(DISTINCT customer_id), NULL FROM snap_customers
    UNION ALL
    SELECT 'dim_campaign', count(*), count(DISTINCT campaign_key), NULL FROM dim_campaign
    UNION ALL
    SELECT 'dim_date', count(*), count(DISTINCT date_key), NULL FROM dim_date
    UNION ALL
    SELECT 'fct_daily_spend', count(*), count(DISTINCT spend_key), coalesce(sum(spend_usd), 0)
    FROM fct_daily_spend
    UNION ALL
    SELECT 'agg_channel_performance', count(*), NULL, coalesce(sum(total_spend_usd), 0)
    FROM agg_channel_performance
) AS accounts(table_name, row_count, key_count, spend_usd)

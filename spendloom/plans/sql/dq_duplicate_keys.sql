-- Keys that occur in more than one row.
-- uses: stg_customers, dim_campaign, dim_date, fct_daily_spend
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'stg_customers', customer_id::VARCHAR FROM stg_customers
    UNION ALL SELECT 'dim_campaign', campaign_key FROM dim_campaign
    UNION ALL SELECT 'dim_date', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'fct_daily_spend', spend_key FROM fct_daily_spend
) AS keyed(table_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

-- Each tenant's tables: skipped below any failure, otherwise failed or passed.
-- uses: tenant_check_failures, csv_records, delivered_spend, dim_date
WITH lineage(table_name, upstream) AS (VALUES
    ('meta_ads_spend', []), ('google_ads_spend', []), ('customers', []), ('dim_date', []),
    ('stg_spend', ['meta_ads_spend', 'google_ads_spend']),
    ('stg_customers', ['customers']), ('snap_customers', ['customers']),
    ('dim_campaign', ['meta_ads_spend', 'google_ads_spend', 'stg_spend']),
    ('fct_daily_spend', ['meta_ads_spend', 'google_ads_spend', 'stg_spend']),
    ('agg_channel_performance',
     ['meta_ads_spend', 'google_ads_spend', 'stg_spend', 'dim_campaign', 'fct_daily_spend'])
),
loaded AS (
    SELECT tenant, count(*) FILTER (feed = 'meta') AS meta_rows,
           count(*) FILTER (feed = 'google') AS google_rows,
           count(*) FILTER (feed = 'customers') AS customer_rows,
           count(DISTINCT TRY_CAST(cells[1] AS BIGINT)) FILTER (feed = 'customers') AS customer_ids,
           count(DISTINCT (feed, cells[2])) FILTER (feed <> 'customers') AS campaigns,
           count(DISTINCT (feed, cells[1])) FILTER (feed <> 'customers') AS channel_days
    FROM csv_records
    WHERE is_latest
    GROUP BY tenant
),
tenants AS (
    SELECT tenant, coalesce(list(table_name) FILTER (failures > 0), []) AS faulty
    FROM (SELECT DISTINCT tenant FROM landing_lines) LEFT JOIN tenant_check_failures USING (tenant)
    GROUP BY tenant
),
expected AS (
    SELECT *, unnest((SELECT list(table_name) FROM lineage)) AS table_name FROM tenants
)
SELECT tenant, table_name,
       CASE WHEN list_has_any(faulty, upstream) THEN 'skipped'
            WHEN list_contains(faulty, table_name) THEN 'failed' ELSE 'passed' END AS status,
       CASE WHEN status = 'passed' THEN coalesce(CASE table_name
           WHEN 'meta_ads_spend' THEN meta_rows
           WHEN 'google_ads_spend' THEN google_rows
           WHEN 'customers' THEN customer_rows
           WHEN 'stg_customers' THEN customer_rows
           WHEN 'snap_customers' THEN customer_ids
           WHEN 'dim_date' THEN (SELECT count(*) FROM dim_date)
           WHEN 'dim_campaign' THEN campaigns
           WHEN 'agg_channel_performance' THEN channel_days
           ELSE meta_rows + google_rows END, 0)
       END AS row_count
FROM expected JOIN lineage USING (table_name) LEFT JOIN loaded USING (tenant)

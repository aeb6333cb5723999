-- Rows and distinct ids per load.
SELECT 'meta_ads_spend' AS table_name, _loaded_at AS load_ts, count(*) AS row_count,
       count(DISTINCT campaign_id) AS distinct_ids
FROM meta_ads_spend GROUP BY _loaded_at
UNION ALL
SELECT 'google_ads_spend', _loaded_at, count(*), count(DISTINCT ad_group_id)
FROM google_ads_spend GROUP BY _loaded_at
UNION ALL
SELECT 'customer_snapshots', run_ts, count(*), count(DISTINCT customer_id)
FROM customer_snapshots GROUP BY run_ts

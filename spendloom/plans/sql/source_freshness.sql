-- Each source's age at noon on 2 April 2025.
SELECT source_name, max_loaded_at,
       date_diff('microsecond', max_loaded_at, TIMESTAMP '2025-04-02 12:00:00') / 3.6e9
           AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > error_hours THEN 'error'
            WHEN age_hours > warn_hours THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'meta_ads_spend', max(_loaded_at), 25, 49 FROM meta_ads_spend
    UNION ALL
    SELECT 'google_ads_spend', max(_loaded_at), 25, 49 FROM google_ads_spend
    UNION ALL
    SELECT 'customers', max(_loaded_at), 49, 73
    FROM customer_snapshots
    WHERE run_ts = (SELECT max(run_ts) FROM customer_snapshots)
) AS sources(source_name, max_loaded_at, warn_hours, error_hours)

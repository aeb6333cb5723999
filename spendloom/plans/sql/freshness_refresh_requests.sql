-- The decision of an hourly freshness watch.
WITH meta_loads AS (SELECT DISTINCT _loaded_at FROM meta_ads_spend),
google_loads AS (SELECT DISTINCT _loaded_at FROM google_ads_spend),
runs AS (SELECT run_ts, max(_loaded_at) AS newest FROM customer_snapshots GROUP BY run_ts),
stamps AS (
    SELECT checked_at,
           (SELECT max(_loaded_at) FROM meta_loads WHERE _loaded_at <= checked_at) AS meta,
           (SELECT max(_loaded_at) FROM google_loads WHERE _loaded_at <= checked_at) AS google,
           (SELECT newest FROM runs WHERE run_ts <= checked_at ORDER BY run_ts DESC LIMIT 1)
               AS customers
    FROM generate_series(TIMESTAMP '2025-03-19', TIMESTAMP '2025-04-03', INTERVAL 1 HOUR)
        AS hours(checked_at)
),
counted AS (
    SELECT checked_at,
           if(checked_at <= meta + INTERVAL 49 HOUR, 0, 1)
           + if(checked_at <= google + INTERVAL 49 HOUR, 0, 1)
           + if(checked_at <= customers + INTERVAL 73 HOUR, 0, 1) AS stale_sources
    FROM stamps
)
SELECT checked_at, stale_sources, if(stale_sources > 0, 'refresh', 'skip') AS decision,
       CASE WHEN stale_sources > 0 THEN 'freshness_alert_'
           || (row_number() OVER (PARTITION BY stale_sources > 0 ORDER BY checked_at) - 1)
       END AS run_key
FROM counted

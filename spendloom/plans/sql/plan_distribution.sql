-- Rows per run and tier.
SELECT run_ts, plan_tier, count(*) AS row_count,
       (row_number() OVER (PARTITION BY run_ts ORDER BY count(*) DESC, plan_tier))::INTEGER
           AS tier_rank
FROM customer_snapshots
WHERE plan_tier IS NOT NULL
GROUP BY run_ts, plan_tier

-- Customers per tier at the end of every day.
-- uses: customer_versions
WITH days AS (
    SELECT unnest(generate_series(min(run_ts)::DATE, max(run_ts)::DATE, INTERVAL 1 DAY))::DATE
               AS date_day
    FROM customer_snapshots
),
grid AS (
    SELECT date_day, unnest(['free', 'starter', 'growth', 'enterprise', 'other']) AS tier FROM days
)
SELECT date_day, tier AS plan_tier, count(customer_id) AS customer_count,
       count(customer_id) - lag(count(customer_id)) OVER (PARTITION BY tier ORDER BY date_day)
           AS net_change
FROM grid
LEFT JOIN customer_versions AS v
    ON tier = if(tier_rank IS NULL, 'other', v.plan_tier) AND valid_from::DATE <= date_day
   AND coalesce(valid_to::DATE, DATE '9999-12-31') > date_day
GROUP BY date_day, tier

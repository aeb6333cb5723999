-- Tiers and platforms outside their lists.
-- uses: stg_customers, stg_spend
SELECT 'stg_customers' AS table_name, 'plan_tier' AS column_name, plan_tier AS bad_value,
       count(*) AS row_count
FROM stg_customers
WHERE plan_tier NOT IN ('free', 'starter', 'growth', 'enterprise')
GROUP BY plan_tier
UNION ALL
SELECT 'stg_spend', 'platform', platform, count(*)
FROM stg_spend
WHERE platform NOT IN ('meta', 'google')
GROUP BY platform

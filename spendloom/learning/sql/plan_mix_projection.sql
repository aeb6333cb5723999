-- Thirty steps of the observed moves between tiers.
-- uses: customer_observations, customer_runs
WITH RECURSIVE tiers AS (SELECT unnest(['free', 'starter', 'growth', 'enterprise']) AS plan_tier),
kept AS (SELECT * FROM customer_observations JOIN tiers USING (plan_tier)),
moves AS (
    SELECT earlier.plan_tier, later.plan_tier AS next_tier,
           count(*) / sum(count(*)) OVER (PARTITION BY earlier.plan_tier) AS rate
    FROM kept AS earlier
    JOIN kept AS later
        ON later.customer_id = earlier.customer_id AND later.run_no = earlier.run_no + 1
    GROUP BY 1, 2
),
steps(step_no, plan_tier, expected) AS (
    SELECT 0, plan_tier, count(*)::DOUBLE
    FROM kept
    WHERE run_no = (SELECT max(run_no) FROM customer_runs)
    GROUP BY plan_tier
    UNION ALL
    SELECT step_no + 1, coalesce(next_tier, plan_tier), sum(expected * coalesce(rate, 1))
    FROM steps LEFT JOIN moves USING (plan_tier)
    WHERE step_no < 30
    GROUP BY 1, 2
)
SELECT step_no, plan_tier, coalesce(expected, 0) AS expected_customers
FROM (SELECT unnest(range(31))::INTEGER AS step_no, plan_tier FROM tiers)
LEFT JOIN steps USING (step_no, plan_tier)

-- Type 2 customer history, with each version's parsed signup day and tier rank.
-- uses: customer_observations
WITH opening AS (
    SELECT *
    FROM customer_observations
    WINDOW runs AS (PARTITION BY customer_id ORDER BY run_ts)
    QUALIFY row_number() OVER runs = 1
         OR plan_tier IS DISTINCT FROM lag(plan_tier) OVER runs
         OR email IS DISTINCT FROM lag(email) OVER runs
)
SELECT *, run_ts AS valid_from,
       lead(run_ts) OVER (PARTITION BY customer_id ORDER BY run_ts) AS valid_to,
       list_position(['free', 'starter', 'growth', 'enterprise'], plan_tier) AS tier_rank
FROM opening

-- A version is an unbroken stretch of runs with the same tier and email.
-- uses: customer_observations, customer_runs
WITH stretches AS (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY customer_id, plan_tier, email ORDER BY run_no) AS stretch
    FROM customer_observations
),
versions AS (
    SELECT *, max(run_no) OVER same + 1 AS closing_no
    FROM stretches
    WINDOW same AS (PARTITION BY customer_id, plan_tier, email, stretch)
    QUALIFY run_no = min(run_no) OVER same
)
SELECT v.customer_id, v.email, v.full_name, v.plan_tier, v.signup_date, v._loaded_at,
       v.run_ts AS valid_from, closing.run_ts AS valid_to,
       CASE WHEN seen.customer_id IS NOT NULL THEN 'change'
            WHEN closing.run_ts IS NOT NULL THEN 'delete' END AS closed_by
FROM versions AS v
LEFT JOIN customer_runs AS closing ON closing.run_no = v.closing_no
LEFT JOIN customer_observations AS seen
    ON seen.run_no = v.closing_no AND seen.customer_id = v.customer_id

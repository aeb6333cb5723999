-- The latest customer snapshot with proper types.
-- uses: customer_rows
SELECT customer_id, email, full_name, plan_tier, signup_day AS signup_date, _loaded_at,
       TIMESTAMP '2025-04-01 06:00:00' AS _bronze_loaded_at
FROM customer_rows
WHERE convertible AND run_ts = (SELECT max(run_ts) FROM customer_snapshots)

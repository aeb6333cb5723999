-- The row that counts for each customer in each run. Runs are numbered from 1.
-- uses: customer_rows
SELECT *, dense_rank() OVER (ORDER BY run_ts) AS run_no
FROM customer_rows
QUALIFY customer_id IS NOT NULL AND row_number() OVER (
    PARTITION BY customer_id, run_ts
    ORDER BY _loaded_at DESC NULLS LAST, plan_tier DESC NULLS LAST, email DESC NULLS LAST,
             full_name DESC NULLS LAST, signup_date DESC NULLS LAST) = 1

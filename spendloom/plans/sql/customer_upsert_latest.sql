-- Each customer's newest row.
-- uses: customer_rows
SELECT customer_id, email, full_name, plan_tier, signup_day AS signup_date, _loaded_at, run_ts
FROM customer_rows
WHERE convertible AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _loaded_at DESC NULLS LAST, run_ts DESC, plan_tier DESC NULLS LAST,
             email DESC NULLS LAST, full_name DESC NULLS LAST, signup_day DESC NULLS LAST) = 1

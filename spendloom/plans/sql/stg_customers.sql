-- Each customer's rows from the last run that got past the watermark, and all such null ids.
-- uses: watermarked_customers
SELECT customer_id, email, full_name, plan_tier, signup_day AS signup_date, _loaded_at
FROM watermarked_customers
WHERE taken
QUALIFY customer_id IS NULL OR run_ts = max(run_ts) OVER (PARTITION BY customer_id)

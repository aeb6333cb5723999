-- Type 2 history of plan tier and email.
-- uses: customer_versions
SELECT customer_id, email, full_name, plan_tier, signup_date, _loaded_at, valid_from, valid_to,
       md5(customer_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS version_id
FROM customer_versions

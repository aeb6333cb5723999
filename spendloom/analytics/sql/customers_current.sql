-- Each customer's open version.
-- uses: customer_versions
SELECT customer_id, email, full_name, plan_tier, valid_from,
       count(*) OVER (PARTITION BY customer_id) AS version_count,
       min(valid_from) OVER (PARTITION BY customer_id) AS first_seen_at
FROM customer_versions
QUALIFY valid_to IS NULL

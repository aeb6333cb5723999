-- Paying and upgraded customers per month of signup.
-- uses: customer_versions
WITH upgrades AS (
    SELECT customer_id
    FROM customer_versions
    QUALIFY tier_rank > lag(tier_rank) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT date_trunc('month', signup_day)::DATE AS cohort_month, count(*) AS customer_count,
       count(*) FILTER (tier_rank > 1) AS paying_count,
       count(*) FILTER (upgraded) AS upgraded_count,
       upgraded_count / customer_count AS upgrade_rate
FROM customer_versions
LEFT JOIN (SELECT DISTINCT customer_id, true AS upgraded FROM upgrades) USING (customer_id)
WHERE valid_to IS NULL AND signup_day IS NOT NULL
GROUP BY cohort_month

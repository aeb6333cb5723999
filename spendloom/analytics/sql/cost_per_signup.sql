-- Monthly spend per signup and per paying signup.
-- uses: dated_spend, customer_versions
WITH spend AS (
    SELECT date_trunc('month', spend_date)::DATE AS month_start, sum(spend_usd) AS spent
    FROM dated_spend
    GROUP BY ALL
),
joiners AS (
    SELECT date_trunc('month', signup_day)::DATE AS month_start, count(*) AS joined,
           count(*) FILTER (tier_rank > 1) AS paying
    FROM customer_versions
    WHERE valid_to IS NULL AND signup_day BETWEEN DATE '2024-01-01' AND DATE '2026-12-30'
    GROUP BY ALL
)
SELECT month_start, coalesce(spent, 0)::DECIMAL(18, 2) AS spend_usd, coalesce(joined, 0) AS signups,
       coalesce(paying, 0) AS paying_signups,
       if(joined > 0, spend_usd::DOUBLE / joined, 0) AS usd_per_signup,
       if(paying > 0, spend_usd::DOUBLE / paying, 0) AS usd_per_paying_signup
FROM spend FULL JOIN joiners USING (month_start)

-- Customers whose staged rows disagree with their open version.
-- uses: snap_customers, stg_customers
WITH staged AS (
    SELECT customer_id, count(*) AS copies, min(plan_tier) AS tier, min(email) AS address
    FROM stg_customers
    GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN copies IS NULL THEN 'not_staged' WHEN copies > 1 THEN 'repeated'
            ELSE 'differs' END AS problem,
       coalesce(copies, 0) AS staged_rows, plan_tier AS history_tier, email AS history_email,
       if(copies = 1, tier, NULL) AS staged_tier, if(copies = 1, address, NULL) AS staged_email
FROM snap_customers LEFT JOIN staged USING (customer_id)
WHERE valid_to IS NULL AND (
    copies IS DISTINCT FROM 1 OR tier IS DISTINCT FROM plan_tier OR address IS DISTINCT FROM email)

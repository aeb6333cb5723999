-- Type 2 history in the order of the exporter's stamps.
WITH stamped AS (
    SELECT *
    FROM customer_snapshots
    WHERE customer_id IS NOT NULL AND _loaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, _loaded_at
        ORDER BY run_ts DESC, plan_tier DESC NULLS LAST, email DESC NULLS LAST,
                 full_name DESC NULLS LAST, signup_date DESC NULLS LAST) = 1
),
opening AS (
    SELECT *
    FROM stamped
    WINDOW stamps AS (PARTITION BY customer_id ORDER BY _loaded_at)
    QUALIFY row_number() OVER stamps = 1
         OR plan_tier IS DISTINCT FROM lag(plan_tier) OVER stamps
         OR email IS DISTINCT FROM lag(email) OVER stamps
)
SELECT customer_id, (row_number() OVER stamps)::INTEGER AS version_no, email, full_name, plan_tier,
       signup_date, _loaded_at AS valid_from, lead(_loaded_at) OVER stamps AS valid_to
FROM opening
WINDOW stamps AS (PARTITION BY customer_id ORDER BY _loaded_at)

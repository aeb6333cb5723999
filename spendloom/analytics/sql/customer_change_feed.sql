-- The differences between consecutive runs.
-- uses: customer_observations, customer_runs
WITH compared AS (
    SELECT run_no, customer_id,
           CASE WHEN earlier.run_ts IS NULL THEN 'insert' WHEN later.run_ts IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           concat_ws(',',
               if(later.email IS DISTINCT FROM earlier.email, 'email', NULL),
               if(later.full_name IS DISTINCT FROM earlier.full_name, 'full_name', NULL),
               if(later.plan_tier IS DISTINCT FROM earlier.plan_tier, 'plan_tier', NULL),
               if(later.signup_date IS DISTINCT FROM earlier.signup_date, 'signup_date', NULL)
           ) AS differing,
           if(change_type = 'delete',
              [earlier.email, earlier.full_name, earlier.plan_tier, earlier.signup_date],
              [later.email, later.full_name, later.plan_tier, later.signup_date]) AS shown
    FROM customer_observations AS later
    FULL JOIN (SELECT * REPLACE (run_no + 1 AS run_no) FROM customer_observations) AS earlier
        USING (run_no, customer_id)
)
SELECT run_ts, customer_id, change_type,
       if(change_type = 'update', differing, NULL) AS changed_columns, shown[1] AS email,
       shown[2] AS full_name, shown[3] AS plan_tier, shown[4] AS signup_date
FROM compared JOIN customer_runs USING (run_no)
WHERE change_type <> 'update' OR differing <> ''

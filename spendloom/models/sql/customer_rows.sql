-- Every snapshot row with its parsed signup day.
SELECT *,
       CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') AND signup_date >= '0001'
            THEN TRY_CAST(signup_date AS DATE) END AS signup_day,
       signup_date IS NULL OR signup_day IS NOT NULL AS convertible
FROM customer_snapshots

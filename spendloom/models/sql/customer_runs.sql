-- The runs, numbered from 1.
SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS run_no
FROM customer_snapshots
GROUP BY run_ts

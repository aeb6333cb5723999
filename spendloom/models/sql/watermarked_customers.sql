-- Every snapshot row with the watermark that its run meets and whether it is taken.
-- uses: customer_rows
WITH runs AS (
    SELECT run_ts, max(_loaded_at) FILTER (convertible) AS newest
    FROM customer_rows
    GROUP BY run_ts
),
marks AS (
    SELECT run_ts, run_ts = (SELECT min(run_ts) FROM runs) AS is_first,
           CASE WHEN (SELECT newest FROM runs ORDER BY run_ts LIMIT 1) IS NOT NULL
                THEN (SELECT max(newest) FROM runs AS earlier WHERE earlier.run_ts < this.run_ts)
           END AS watermark
    FROM runs AS this
)
SELECT *, convertible AND (is_first OR coalesce(_loaded_at > watermark, false)) AS taken
FROM customer_rows JOIN marks USING (run_ts)

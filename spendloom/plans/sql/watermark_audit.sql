-- What became of each run's rows.
-- uses: watermarked_customers
WITH fates AS (
    SELECT *, convertible AND NOT taken AS dropped,
           min(run_ts) FILTER (taken) OVER (PARTITION BY customer_id) AS first_taken
    FROM watermarked_customers
)
SELECT run_ts, watermark, count(*) FILTER (NOT convertible) AS unconverted_rows,
       count(*) FILTER (taken) AS taken_rows,
       count(*) FILTER (dropped AND _loaded_at IS NULL) AS unstamped_rows,
       count(*) FILTER (dropped AND _loaded_at = watermark) AS equal_rows,
       count(_loaded_at) FILTER (dropped AND _loaded_at IS DISTINCT FROM watermark) AS late_rows,
       count(DISTINCT customer_id) FILTER (taken AND run_ts = first_taken) AS inserted_ids,
       count(DISTINCT customer_id) FILTER (taken AND run_ts > first_taken) AS replaced_ids
FROM fates
GROUP BY run_ts, watermark

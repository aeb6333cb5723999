-- How many days late the rows of each month arrived.
-- uses: dated_spend
WITH lags AS (
    SELECT platform, date_trunc('month', spend_date)::DATE AS month_start,
           (_loaded_at::DATE - spend_date)::INTEGER AS days_late
    FROM dated_spend
)
SELECT platform, month_start, count(*) AS row_count, count(*) FILTER (days_late > 1) AS late_rows,
       list(days_late ORDER BY days_late)[(count(*) + 1) // 2] AS p50_lag_days,
       list(days_late ORDER BY days_late)[(count(*) * 99 + 99) // 100] AS p99_lag_days,
       max(days_late) AS max_lag_days
FROM lags
GROUP BY platform, month_start

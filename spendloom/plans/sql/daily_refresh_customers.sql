-- Each tenant's staged customers and their history after all daily runs.
-- uses: daily_deliveries, csv_records
WITH applied AS (
    SELECT * FROM daily_deliveries
    ANTI JOIN (SELECT * FROM csv_records WHERE reason IS NOT NULL OR cells[1] IS NULL)
        USING (tenant, feed, delivered_at)
    WHERE feed = 'customers'
),
snapshots AS (
    SELECT tenant, run_ts, TRY_CAST(cells[1] AS BIGINT) AS customer_id, cells[2] AS email,
           cells[3] AS full_name, cells[4] AS plan_tier, cells[5] AS signup_date,
           TRY_CAST(cells[6] AS TIMESTAMP) AS _loaded_at,
           cells[5] IS NULL OR (regexp_full_match(cells[5], '\d{4}-\d\d-\d\d')
               AND cells[5] >= '0001' AND TRY_CAST(cells[5] AS DATE) IS NOT NULL) AS convertible
    FROM applied JOIN csv_records USING (tenant, feed, delivered_at)
),
runs AS (
    SELECT tenant, run_ts, max(_loaded_at) FILTER (convertible) AS newest
    FROM applied LEFT JOIN snapshots USING (tenant, run_ts)
    GROUP BY ALL
),
marks AS (
    SELECT this.tenant, this.run_ts, count(earlier.tenant) = 0 AS is_first,
           CASE WHEN first(earlier.newest ORDER BY earlier.run_ts) IS NOT NULL
                THEN max(earlier.newest) END AS watermark
    FROM runs AS this
    LEFT JOIN runs AS earlier ON earlier.tenant = this.tenant AND earlier.run_ts < this.run_ts
    GROUP BY 1, 2
),
staged AS (
    SELECT * FROM snapshots JOIN marks USING (tenant, run_ts)
    WHERE convertible AND (is_first OR _loaded_at > watermark)
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY tenant, customer_id)
),
observed AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY tenant, customer_id, run_ts
        ORDER BY _loaded_at DESC NULLS LAST, plan_tier DESC NULLS LAST, email DESC NULLS LAST,
                 full_name DESC NULLS LAST, signup_date DESC NULLS LAST) = 1
),
opening AS (
    SELECT * FROM observed
    WINDOW in_order AS (PARTITION BY tenant, customer_id ORDER BY run_ts)
    QUALIFY row_number() OVER in_order = 1
         OR plan_tier IS DISTINCT FROM lag(plan_tier) OVER in_order
         OR email IS DISTINCT FROM lag(email) OVER in_order
)
SELECT tenant, 'snap_customers' AS table_name, customer_id, email, full_name, plan_tier,
       signup_date, _loaded_at, run_ts AS valid_from,
       lead(run_ts) OVER (PARTITION BY tenant, customer_id ORDER BY run_ts) AS valid_to,
       md5(customer_id || '|' || strftime(run_ts, '%Y-%m-%d %H:%M:%S')) AS version_id
FROM opening
UNION ALL
SELECT tenant, 'stg_customers', customer_id, email, full_name, plan_tier, signup_date, _loaded_at,
       NULL, NULL, NULL
FROM staged

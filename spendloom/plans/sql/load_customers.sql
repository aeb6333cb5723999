-- The accepted lines of each tenant's latest customer export.
-- uses: csv_records
SELECT tenant, TRY_CAST(cells[1] AS BIGINT) AS customer_id, cells[2] AS email,
       cells[3] AS full_name, cells[4] AS plan_tier, cells[5] AS signup_date,
       TRY_CAST(cells[6] AS TIMESTAMP) AS _loaded_at
FROM csv_records
WHERE feed = 'customers' AND is_latest AND reason IS NULL

-- The accepted lines of all customer deliveries, typed, and whether they convert.
-- uses: csv_records
SELECT tenant, TRY_CAST(cells[1] AS BIGINT) AS customer_id, cells[2] AS email,
       cells[3] AS full_name, cells[4] AS plan_tier,
       CASE WHEN regexp_full_match(cells[5], '\d{4}-\d\d-\d\d') AND cells[5] >= '0001'
            THEN TRY_CAST(cells[5] AS DATE) END AS signup_date,
       TRY_CAST(cells[6] AS TIMESTAMP) AS _loaded_at,
       nullif(fields[list_position(header, 'sales_zone')], '') AS sales_zone,
       delivered_at, is_latest, (cells[5] IS NULL) = (signup_date IS NULL) AS convertible
FROM csv_records
WHERE feed = 'customers' AND reason IS NULL

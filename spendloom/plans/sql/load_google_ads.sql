-- The accepted lines of each tenant's latest ad-group export.
-- uses: csv_records
SELECT tenant, cells[1] AS report_date, cells[2] AS ad_group_id, cells[3] AS ad_group_name,
       TRY_CAST(cells[4] AS BIGINT) AS imps, TRY_CAST(cells[5] AS BIGINT) AS clks,
       TRY_CAST(cells[6] AS DOUBLE) AS cost_usd,
       TIMESTAMP '2025-04-01 06:00:00' AS _loaded_at
FROM csv_records
WHERE feed = 'google' AND is_latest AND reason IS NULL

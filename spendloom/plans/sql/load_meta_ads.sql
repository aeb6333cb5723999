-- The accepted lines of each tenant's latest campaign export.
-- uses: csv_records
SELECT tenant, cells[1] AS date, cells[2] AS campaign_id, cells[3] AS campaign_name,
       TRY_CAST(cells[4] AS BIGINT) AS impressions, TRY_CAST(cells[5] AS BIGINT) AS clicks,
       TRY_CAST(cells[6] AS BIGINT) AS spend_cents,
       TIMESTAMP '2025-04-01 06:00:00' AS _loaded_at
FROM csv_records
WHERE feed = 'meta' AND is_latest AND reason IS NULL

-- The ad-group feed in the common schema.
-- uses: stg_spend
SELECT *, TIMESTAMP '2025-04-01 06:00:00' AS _bronze_loaded_at
FROM stg_spend
WHERE platform = 'google'

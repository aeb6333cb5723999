-- The fact as loaded before 2025, with 90 days recomputed from all loads.
-- uses: fact_rows
SELECT * EXCLUDE (_loaded_at, campaign_id, campaign_name, raw_amount)
FROM fact_rows
WHERE _loaded_at < TIMESTAMP '2025-01-01'
   OR date_key BETWEEN DATE '2024-12-22' AND DATE '2025-03-21'

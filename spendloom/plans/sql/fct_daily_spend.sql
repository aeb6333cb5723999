-- One fact row per staged spend row.
-- uses: fact_rows
SELECT * EXCLUDE (_loaded_at, campaign_id, campaign_name, raw_amount) FROM fact_rows

-- One fact row per distinct raw row.
-- uses: fact_rows
SELECT * EXCLUDE (campaign_id, campaign_name, raw_amount) FROM (SELECT DISTINCT * FROM fact_rows)

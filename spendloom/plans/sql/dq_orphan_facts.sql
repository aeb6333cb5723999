-- Fact keys that the calendar, or the campaign dimension as of March 2025, lacks.
-- uses: fact_rows, dim_date
SELECT column_name, key_value, count(*) AS row_count,
       coalesce(sum(spend), 0)::DECIMAL(18, 2) AS spend_usd
FROM (
    SELECT 'campaign_key', campaign_key, spend_usd
    FROM fact_rows
    WHERE campaign_key NOT IN (
        SELECT campaign_key FROM fact_rows WHERE _loaded_at < TIMESTAMP '2025-03-01')
    UNION ALL
    SELECT 'date_key', date_key::VARCHAR, spend_usd
    FROM fact_rows
    WHERE date_key NOT IN (SELECT date_key FROM dim_date)
) AS orphans(column_name, key_value, spend)
GROUP BY ALL

-- One row per campaign and name.
-- uses: fact_rows
SELECT campaign_key, campaign_id, campaign_name, platform, min(date_key) AS first_seen_date,
       max(date_key) AS last_seen_date
FROM fact_rows
GROUP BY ALL

-- One row per campaign, under its latest name.
-- uses: fact_rows
SELECT campaign_key, campaign_id,
       first(fact_rows.campaign_name
             ORDER BY date_key DESC NULLS LAST, fact_rows.campaign_name DESC)
           FILTER (fact_rows.campaign_name IS NOT NULL) AS campaign_name,
       platform, min(date_key) AS first_seen_date, max(date_key) AS last_seen_date,
       count(DISTINCT fact_rows.campaign_name) AS name_count
FROM fact_rows
GROUP BY campaign_key, campaign_id, platform

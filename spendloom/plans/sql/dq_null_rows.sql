-- Staged spend rows with a null in a required column.
-- uses: stg_spend
SELECT *,
       concat_ws(',', if(campaign_id IS NULL, 'campaign_id', NULL),
                 if(spend_date IS NULL, 'spend_date', NULL),
                 if(spend_usd IS NULL, 'spend_usd', NULL),
                 if(impressions IS NULL, 'impressions', NULL),
                 if(clicks IS NULL, 'clicks', NULL)) AS null_columns
FROM stg_spend
WHERE null_columns <> ''

-- Staged rows and spend by their first fault.
-- uses: stg_spend
WITH faulted AS (
    SELECT *,
           CASE WHEN campaign_id IS NULL OR spend_date IS NULL OR impressions IS NULL
                  OR clicks IS NULL OR spend_usd IS NULL THEN 'null_value'
                WHEN spend_usd < 0 THEN 'negative_spend'
                WHEN spend_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-12-30'
                THEN 'off_calendar' END AS fault
    FROM stg_spend
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY fault, platform, campaign_id, spend_date) AS copies
    FROM faulted
)
SELECT platform, coalesce(fault, if(copies > 1, 'repeated_key', 'published')) AS outcome,
       count(*) AS row_count, coalesce(sum(spend_usd), 0)::DECIMAL(18, 2) AS spend_usd
FROM counted
GROUP BY 1, 2
